"""A small retail dataset in which nearly every row is an edge case. All data is synthetic,
including the deliberately malformed CSV lines and hyperparameter strings."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.models.space import INTEGER, LOG_UNIFORM, SEARCH_SPACE
from shelfcast.sources import schemas
from shelfcast.timeline import DaySpan, day_to_date

HISTORY = DaySpan(1, 1913)
QUOTED_ITEM = 'pan, 12" größe '

# One (item, department, category, store, state) tuple per series.
LISTINGS = [
    ("apple", "FOOD_1", "FOOD", "CA_1", "CA"),
    ("apple", "FOOD_1", "FOOD", "CA_2", "CA"),
    ("apple", "FOOD_1", "FOOD", "TX_1", "TX"),
    ("Zest", "FOOD_2", "FOOD", "TX_1", "TX"),
    (QUOTED_ITEM, "HOME_1", "HOME", "TX_1", "TX"),
    ("evaluation_kit", "HOME_1", "HOME", "WI_1", "WI"),
    ("\N{FULLWIDTH TILDE}", "HOME_2", "HOME", "NY_1", "NY"),
    ("\N{GRINNING FACE}", "HOME_2", "HOME", "WI_1", "WI"),
    ("all", "all", "all", "CA_1", "CA"),
    ("unknown_sales", "VOID_1", "VOID", "CA_3", "CA"),
    ("never_sold", "IDLE_1", "IDLE", "CA_2", "CA"),
    ("sold_once", "FOOD_2", "FOOD", "CA_2", "CA"),
]


def make_series_id(item: str, store: str, split: str = "validation") -> str:
    return f"{item}_{store}_{split}"


def make_week_key(day: int) -> int:
    """Return the day's week key. Keys are deliberately decreasing and non-consecutive."""
    return 90000 - 7 * ((day - 1) // 7)


def table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    return {
        "retail_calendar": table(_make_calendar_rows(), schemas.CALENDAR_SCHEMA),
        "sales_wide": table(
            _make_sales_rows(rng), schemas.build_sales_schema(HISTORY.labels)
        ),
        "sell_prices": table(_make_price_rows(rng), schemas.PRICES_SCHEMA),
        "forecast_template": table(_make_template_rows(), schemas.TEMPLATE_SCHEMA),
        "store_reports": table(_make_report_rows(rng), schemas.REPORTS_SCHEMA),
        "price_lines": table(_make_price_line_rows(), schemas.PRICE_LINES_SCHEMA),
        "issued_forecasts": table(_make_forecast_rows(rng), schemas.FORECASTS_SCHEMA),
        "search_trials": table(_make_trial_rows(rng), schemas.TRIALS_SCHEMA),
    }


def _make_calendar_rows():
    events = {
        3: ("Fair", "Civic", "Fair", "Civic"),
        10: (None, None, "été, late", "unknown"),
        1600: ("unknown", "Zeal", None, None),
        1910: ("Fair", "Civic", None, None),
        1920: ("OnlyInHorizon", "Games", None, None),
        1950: ("OnlyInSecondHorizon", "Late", None, None),
    }
    for day in DaySpan(1, 1969):
        dt = day_to_date(day)
        default_event = (
            ("Market", "Civic", None, None) if day % 97 == 0 else (None,) * 4
        )
        flags = (int(dt.day <= 10), int(5 < dt.day <= 15), int(dt.day % 2))
        weekday = (f"{dt:%A}", (day - 1) % 7 + 1)
        fields = (make_week_key(day), *weekday, dt.month, dt.year, f"d_{day}")
        yield dt, *fields, *events.get(day, default_event), *flags


def _make_sales_rows(rng):
    n_days = len(HISTORY)
    demand = [
        rng.poisson(rate, n_days).astype(float)
        for rate in (9, 4, 0.05, 2, 1, 3, 0.3, 5)
    ]
    demand[0][[100, 1800]] = 2_000_000
    demand[0][300:380] = 32767
    demand[0][340] = 32766
    demand[1][:600] = 0
    demand[1][1700:1706] = np.nan
    demand[3][1850:] = 0
    demand[3][200:228] = demand[3][400:427] = demand[3][500:560] = 0
    demand[3][[199, 228, 399, 427, 530]] = 1, 1, 1, 1, np.nan
    demand[4][:40] = [-2] + [0] * 39
    demand[4][[900, 1890]] = -128
    demand[5][1000:1100] = 127
    demand += [
        np.full(n_days, 3.0),
        np.full(n_days, np.nan),
        np.zeros(n_days),
        np.zeros(n_days),
    ]
    demand[-1][-1] = 5
    for (item, dept, cat, store, state), units in zip(LISTINGS, demand, strict=True):
        daily_units = [None if np.isnan(value) else int(value) for value in units]
        yield make_series_id(item, store), item, dept, cat, store, state, *daily_units


def _make_price_rows(rng):
    store_items = [(store, item) for item, _, _, store, _ in LISTINGS[:-2]]
    # The last pair is a different store and item, but its series ID collides with apple in CA_1.
    for index, (store, item) in enumerate(
        [*store_items, ("AK_9", "new"), ("1", "apple_CA")]
    ):
        price = 1.1 + index
        for day in range(1 + 70 * (index % 3), 1990, 7):
            if index != 8 and rng.random() < 0.1:
                price = round(price * rng.uniform(0.8, 1.25), 2)
            anomaly_draw = rng.random() if index % 2 else 1
            sell_price = (
                None if anomaly_draw < 0.005 else 0.0 if anomaly_draw < 0.015 else price
            )
            n_copies = (
                0
                if 0.015 <= anomaly_draw < 0.02
                else 3 if 0.02 <= anomaly_draw < 0.05 else 1
            )
            sell_price = 100 * price if day == 701 else sell_price
            yield from [(store, item, make_week_key(day), sell_price)] * n_copies


def _make_template_rows():
    ids = [
        make_series_id(item, store, split)
        for item, _, _, store, _ in LISTINGS
        for split in ("validation", "evaluation")
    ]
    ids = [
        series_id
        for series_id in ids
        if series_id not in ("apple_CA_2_validation", "Zest_TX_1_evaluation")
    ]
    ids += [
        "new_AK_9_validation",
        "new_AK_9_evaluation",
        "apple_CA_1",
        "apple_CA_1_VALIDATION",
    ]
    ids += ["reevaluation", "validation"]
    for index, series_id in enumerate(ids):
        yield series_id, *([None, index, -1, 40] * 7 if index % 3 == 0 else [0] * 28)


def _make_report_rows(rng):
    start_ts = datetime(2016, 4, 26)
    rows = []
    for item, _, _, store, _ in LISTINGS[:-1]:
        for day in [*range(1914, 1942), *rng.integers(1880, 1942, 12).tolist()]:
            if item == "apple" or rng.random() < 0.95:
                hours = 24 * (max(day, 1914) - 1914) + rng.choice([0, 3, 23.99, 24, 70])
                units = int(rng.poisson(3))
                rows.append(
                    (
                        store,
                        item,
                        day_to_date(day),
                        units,
                        start_ts + timedelta(hours=hours),
                    )
                )
    late_ts = datetime(2016, 6, 30, 23, 59, 59, 999999)
    rows += [
        ("CA_1", "apple", day_to_date(1920), 50, late_ts),
        ("CA_1", "apple", day_to_date(1920), 60, late_ts),
        ("CA_1", "apple", day_to_date(1921), -4, late_ts),
        ("CA_1", "apple", day_to_date(1922), None, late_ts),
        ("CA_1", "apple", None, 1, late_ts),
        ("CA_1", None, day_to_date(1922), 1, late_ts),
        ("CA_1", "apple ", day_to_date(1922), 1, late_ts),
        ("CA_1", "apple", day_to_date(1), 77, late_ts),
        ("CA_1", "apple", day_to_date(1950), 8, start_ts),
        ("CA_1", "apple", date(2000, 1, 1), 8, late_ts),
        ("CA_1", "all", day_to_date(1800), 3, late_ts),
        ("1", "apple_CA", day_to_date(1923), 9, late_ts),
        ("AK_9", "new", day_to_date(1923), 0, datetime(2016, 3, 13, 2, 30)),
        ("AK_8", None, None, None, late_ts),
    ]
    reports = [
        (int(report_id), *row)
        for report_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    reports += reports[::5] + reports[-14:] + [reports[0]] * 200
    return [reports[index] for index in rng.permutation(len(reports))]


def _make_price_line_rows():
    week = make_week_key(1900)
    lines = [
        "store_id,item_id,wm_yr_wk,sell_price",
        f"CA_1,apple,{week},2.5",
        f'"CA_1","apple","{week}","3"',
        f"CA_1,all,{week},9.1",
        f'TX_1,"pan, 12"" größe ",{week},0',
        "CA_1,apple,000000000000000007,007.50",
        "CA_1,apple,1234567890123456789,1",
        ' CA_1,"""",1,1',
        f"CA_1,{'long ' * 20_000},1,1",
        'CA_1,"' + 'a""' * 20_000 + '",1,1',
        "store_id,item_id,wm_yr_wk,sell_price",
        "store_id,item_id,wm_yr_wk,sell_price ",
        *(
            f"CA_1,apple,1,{price}"
            for price in ("", "-1", "NaN", "1.", ".5", "1e3", '"1,5"', "1 ")
        ),
        *(f"CA_1,{item},1,1" for item in ("", '""', '"open', 'a"b', '"a"b', "a,b")),
        "CA_1,apple,\N{ARABIC-INDIC DIGIT ONE},1",
        "CA_1,apple,1,1\n",
        "CA_1;apple;1;1",
        "CA_1,apple,1",
        " ",
        "",
        None,
    ]
    return [
        (index, f"part_{index // 10}.csv", line) for index, line in enumerate(lines)
    ]


def _make_forecast_rows(rng):
    ids = [make_series_id(item, store) for item, _, _, store, _ in LISTINGS]
    runs = [
        ("trees", 1800),
        ("trees", 1850),
        ("mean", 1850),
        ("early", 10),
        ("ahead", 1900),
    ]
    for model, origin in runs:
        for index, series_id in enumerate(
            [*ids[:-1], "stranger", "apple_CA_1_evaluation"]
        ):
            for step in range(0 if index == 2 else 1, {1: 30, 3: 20}.get(index, 29)):
                prediction = None if (index, step) == (4, 5) else rng.normal(3, 2)
                row = (
                    series_id,
                    model,
                    day_to_date(origin),
                    day_to_date(origin + step),
                    prediction,
                )
                yield from [row] * (2 if index == 5 and step % 9 == 0 else 1)
    yield "stranger", "unmatched", day_to_date(1800), day_to_date(1801), 1.0
    yield ids[0], "before_history", day_to_date(-5), day_to_date(2), 1.0
    yield ids[0], "after_history", day_to_date(1930), day_to_date(1913), 1.0


def format_params(params: dict) -> str:
    return f"OrderedDict({list(params.items())})"


def sample_params(rng) -> dict:
    def sample_value(low: float, high: float, prior: str) -> float:
        if prior == LOG_UNIFORM:
            return float(low * (high / low) ** rng.random())
        if prior == INTEGER:
            return int(rng.integers(low, high + 1))
        return rng.uniform(low, high)

    return {name: sample_value(*prior) for name, *prior in SEARCH_SPACE}


def _make_trial_rows(rng):
    valid_params = sample_params(rng)
    valid_text = format_params(valid_params)
    texts = [
        None,
        "",
        valid_text[:-1],
        valid_text + "\n",
        valid_text.replace(", ", ",", 1),
        valid_text.replace("max_bin", "max_depth"),
        valid_text.replace("max_bin", "Max_bin"),
        format_params({**valid_params, "max_bin": float("nan")}),
        format_params({**valid_params, "max_bin": 0}).replace(
            "'max_bin', 0", "'max_bin', 1e999"
        ),
        format_params({**valid_params, "max_bin": 0}).replace(
            "'max_bin', 0", "'max_bin', 100 + 1"
        ),
        format_params({**valid_params, "extra": 1}),
        format_params(dict(list(valid_params.items())[1:])),
        format_params(dict(reversed(valid_params.items()))),
        format_params({**valid_params, "num_leaves": 2.5}),
        format_params({**valid_params, "num_leaves": -3}),
        format_params(
            {
                **valid_params,
                "num_leaves": 100.0,
                "reg_alpha": 1e-09,
                "learning_rate": 1,
            }
        ),
        "OrderedDict([" + ", ".join(["('max_bin', 100)"] * 5000) + "])",
        valid_text,
    ]
    rows = [
        (9, trial, params, -2.0, -2.5, -3.0 - trial % 4)
        for trial, params in enumerate(texts)
    ]
    for trial in range(70):
        scores = (-4.0,) * 3 if trial > 45 else rng.uniform(-4, -1, 3).tolist()
        scores = (None, *scores[1:]) if trial in (0, 1, 30, 69) else scores
        rows.append((2, trial, format_params(sample_params(rng)), *scores))
    rows += [(3, 0, valid_text, None, None, None), (4, 5, valid_text, -1.0, -1.0, -1.0)]
    rows += [(5, trial, valid_text, -0.1, -0.1, -0.1 * trial) for trial in range(1, 8)]
    rows += rows[::4]
    return [
        (*rows[index], datetime(2016, 5, 1)) for index in rng.permutation(len(rows))
    ]
