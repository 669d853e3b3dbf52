"""Access to stored features for model training and scoring."""

from __future__ import annotations

import math
from functools import cached_property
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import NUMERIC_FEATURES, MODEL_FEATURES
from shelfcast.models.bins import BinnedRows, feature_array
from shelfcast.models.settings import FULL_MODEL, Settings
from shelfcast.operators.encoding import build_label_dictionary
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.splits import build_design_matrix
from shelfcast.sources.feature_store import FeatureStore, on_days
from shelfcast.sources.tables import Inputs
from shelfcast.sources.workspace import Workspace
from shelfcast.timeline import (
    HORIZON_DAYS,
    DaySpan,
    Timeline,
    date_to_day,
    build_expanding_folds,
)

# Spark config key and default for the number of training examples per partition. MLlib samples
# rows by partition, so a fit is only reproducible with the same value.
ROWS_PER_PARTITION_KEY = "spark.shelfcast.training.rowsPerPartition"
ROWS_PER_PARTITION = 100_000

# Rows are binned with the smallest of these counts that is at least ``max_bin``, so that search
# trials can share binned data. Each fit selects its own split thresholds from the bin edges.
BIN_COUNTS = (256, 1024)


def get_bin_count(params: Settings) -> int:
    """Return the number of bins used to bin the rows for a fit with ``params``."""
    max_bin = int({**FULL_MODEL, **params}["max_bin"])
    return next((num_bins for num_bins in BIN_COUNTS if max_bin <= num_bins), max_bin)


def build_feature_vector() -> Column:
    """Assemble the design matrix features into a vector column for MLlib estimators."""
    return array_to_vector(feature_array())


class TrainingData:
    """A feature table with its label encoding dictionary and the timeline defining its splits.

    Labelled rows are available as *binned rows* for the boosted trees, and as *examples* (``date``,
    ``label``, ``features``) for MLlib estimators. Both are cached on first use and shared across
    fits until the context manager exits.
    """

    def __init__(self, features: DataFrame, dictionary: DataFrame, timeline: Timeline):
        self._features = features
        self.dictionary = dictionary
        self.timeline = timeline
        self._cached: list[DataFrame] = []
        self._binned: dict[tuple, BinnedRows] = {}
        self._locks: dict[tuple, Lock] = {}
        self._expected: list[tuple[DaySpan, None]] = []

    @classmethod
    def store(
        cls, inputs: Inputs, workspace: Workspace, horizon_ids: DataFrame | None = None
    ) -> TrainingData:
        """Build and store the label dictionary and the features from the first training day on."""
        timeline = inputs.timeline
        dictionary = workspace.store("label_dictionary", build_label_dictionary(inputs))
        features = build_feature_table(
            inputs, dictionary, timeline.training.first, horizon_ids
        )
        return cls(FeatureStore(workspace).write(features), dictionary, timeline)

    @classmethod
    def read(cls, store: FeatureStore) -> TrainingData:
        """Load stored features, treating the last ``HORIZON_DAYS`` days as the forecast horizon."""
        min_date, max_date = store.as_built().agg(F.min("date"), F.max("date")).first()
        history = DaySpan(date_to_day(min_date), date_to_day(max_date) - HORIZON_DAYS)
        return cls(store.current(), store.dictionary(), Timeline(history))

    def __enter__(self) -> TrainingData:
        return self

    def __exit__(self, *exc_info) -> None:
        for examples in self._cached:
            examples.unpersist()
        self.release_bins()

    def release_bins(self) -> None:
        """Unpersist all binned rows. They are recomputed on demand."""
        while self._binned:
            self._binned.popitem()[1].blocks.unpersist()

    def release_folds(self) -> None:
        """Unpersist binned rows, except those reserved by :meth:`expect_final_fits`."""
        for span, num_bins, like in list(self._binned):
            if (span, like) not in self._expected:
                self._binned.pop((span, num_bins, like)).blocks.unpersist()

    def expect_final_fits(self) -> None:
        """Make :meth:`bin_folds` also bin the full training span, which it already scans."""
        self._expected = [(self.timeline.training, None)]

    def rows(self, span: DaySpan) -> DataFrame:
        """Return the design matrix for ``span``."""
        return build_design_matrix(on_days(self._features, span), self.timeline)

    def labelled(self, span: DaySpan) -> DataFrame:
        return self.rows(span).filter(F.col("label").isNotNull())

    @property
    def holdout(self) -> DataFrame:
        return self.rows(self.timeline.validation)

    @property
    def horizon(self) -> DataFrame:
        return self.rows(self.timeline.horizon)

    def binned(
        self, span: DaySpan, params: Settings, like: DaySpan | None = None
    ) -> BinnedRows:
        """Return the labelled rows in ``span``, binned for a fit with ``params``. If ``like`` is
        given, reuse that span's bin edges so a model trained on it can score these rows.
        """
        num_bins = get_bin_count(params)
        scales = None if like is None else self.binned(like, params).scales
        key = span, num_bins, like
        with self._locks.setdefault(key, Lock()):
            if key not in self._binned:
                if not (
                    binned_rows := BinnedRows.of(self.labelled(span), num_bins, scales)
                ):
                    raise ValueError(f"no demand is known from {span}")
                self._binned[key] = binned_rows
            return self._binned[key]

    def bin_folds(self, params: Settings) -> None:
        """Precompute :meth:`binned` rows for every fold's train and test spans in shared scans."""
        num_bins = get_bin_count(params)
        training_span = self.timeline.training
        spans = list(self._expected)
        for fold in build_expanding_folds(training_span):
            spans += (fold.train, None), (fold.test, fold.train)
        with self._locks.setdefault((num_bins,), Lock()):
            spans = [
                (span, like)
                for span, like in spans
                if (span, num_bins, like) not in self._binned
            ]
            if not spans:
                return
            binned_splits = BinnedRows.of_spans(
                self.labelled(training_span), num_bins, spans
            )
            for (span, like), binned_rows in zip(spans, binned_splits):
                if binned_rows:
                    self._binned[span, num_bins, like] = binned_rows

    def training_bins(self, params: Settings) -> BinnedRows:
        return self.binned(self.timeline.training, params)

    def holdout_bins(self, params: Settings) -> BinnedRows:
        return self.binned(
            self.timeline.validation, params, like=self.timeline.training
        )

    @cached_property
    def training_examples(self) -> DataFrame:
        span = self.timeline.training
        labelled_df = self.labelled(span)
        row_count = labelled_df.count()
        if not row_count:
            raise ValueError(f"no demand is known from {span}")
        # MLlib sampling depends on partitioning and row order. Both are derived from the data here,
        # so fits are reproducible across clusters, table layouts and recomputed partitions.
        rows_per_partition = labelled_df.sparkSession.conf.get(
            ROWS_PER_PARTITION_KEY, str(ROWS_PER_PARTITION)
        )
        num_partitions = math.ceil(row_count / int(rows_per_partition))
        # Spark's cache compresses integer columns, but not doubles or vectors.
        feature_exprs = (
            name if name in NUMERIC_FEATURES else f"int({name}) AS {name}"
            for name in MODEL_FEATURES
        )
        cached_df = (
            labelled_df.selectExpr("id", "date", "label", *feature_exprs)
            .repartition(num_partitions, "id")
            .sortWithinPartitions("date", "id")
            .drop("id")
            .persist()
        )
        self._cached.append(cached_df)
        cached_df.count()
        return cached_df.select(
            "date", "label", build_feature_vector().alias("features")
        )
