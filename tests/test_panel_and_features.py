import pytest

from shelfcast.columns import HIERARCHY_COLUMNS
from shelfcast.operators import encoding, profiling, reshape
from shelfcast.sources.records import create_dataframe
from shelfcast.sources.workspace import checkpoint
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def dictionary(odd):
    return checkpoint(encoding.build_label_dictionary(odd.inputs()))


def test_melt_and_pivot_round_trip_with_arbitrary_day_columns(spark):
    rows = [("a", 1, None, 0), ("b", None, None, None)]
    wide_df = create_dataframe(spark, rows, "id string, d_1 int, d_30 int, d_4 int")
    melted_df = reshape.melt_sales(wide_df, ["id"])
    assert melted_df.count() == 6
    assert_same_rows(
        melted_df.groupBy("id").pivot("day", wide_df.columns[1:]).max("demand"), wide_df
    )


def test_label_encoding_round_trips(odd, dictionary):
    product_df = reshape.build_product_dimension(odd.sales())
    encoded_df = encoding.encode_labels(product_df, dictionary, HIERARCHY_COLUMNS)
    assert_same_rows(
        encoding.decode_labels(encoded_df, dictionary, HIERARCHY_COLUMNS), product_df
    )


def test_downcast_types_strictly_contain_value_range(spark):
    columns = {
        "a bigint": (-127, 126, "tinyint"),
        "b int": (0, 127, "smallint"),
        "c int": (-128, 0, "smallint"),
        "d int": (0, 32767, "int"),
        "e int": (0, 2**31 - 1, "bigint"),
        "f bigint": (None, None, "bigint"),
        "g tinyint": (0, 127, "tinyint"),
        "h double": (-0.5, 3e38, "float"),
        "i double": (0.0, 4e38, "double"),
        "`j k` string": ("x", "y", "string"),
    }
    min_values, max_values, expected_types = zip(*columns.values())
    downcast_df = profiling.downcast_numeric_columns(
        create_dataframe(spark, [min_values, max_values], ", ".join(columns))
    )
    assert tuple(dtype for _, dtype in downcast_df.dtypes) == expected_types
