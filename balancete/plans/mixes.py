"""Peer search, clustering and classification of insurers by their yearly account mix.

A mix is a vector of summed absolute balance changes per three-character account code. It is
L2-normalized to remove the effect of insurer size. Codes are free text with unbounded
cardinality, so the vector is sparse and stores only non-zero entries.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    from_json,
    inline,
    length,
    lit,
    right,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from balancete.functions.arrays import squared_norm, l2_normalize
from balancete.functions.periods import calendar_year
from balancete.functions.values import sum_amounts
from balancete.operators.lookup import LookupTable
from balancete.operators.neighbours import nearest_neighbours
from balancete.operators.ordered import with_serial_ids
from balancete.plans import entries
from balancete.plans.registry import get_latest_records
from balancete.scratch import stage, stage_model

MIX_CODE_LENGTH = 3

# Insurers whose registration number ends in one of these digits are held out to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "1")

MAX_TRAINING_INSURERS = 200_000

_MIX_SCHEMA = "array<struct<index int, value double>>"
_SEED = 1

# The most frequent codes each get their own random forest feature; the rest share a few buckets.
_N_DEDICATED_FEATURES = 48
_N_POOLED_FEATURES = 16


def compute_account_mixes(ledger: DataFrame, year: int) -> DataFrame:
    """Compute the ``mix`` of each ``insurer`` with a non-zero balance change in the year.

    A mix is an array of ``(index, value)``, with codes indexed from 0 by descending frequency.
    """
    rows = ledger.where(length("cd_conta_contabil") == MIX_CODE_LENGTH)
    movements = stage(
        entries.filter_valid_rows(rows, calendar_year(year))
        .groupBy("insurer", col("cd_conta_contabil").alias("code"))
        .agg(
            (sum_amounts(F.abs(entries.increase())) * 100).cast("double").alias("cents")
        )
        .where(col("cents") > 0)
    )
    codes = movements.groupBy("code").agg((-count("*")).alias("rarity"))
    code_indices = with_serial_ids(
        codes, ["rarity", "code"], after=-1, name="index"
    ).drop("rarity")
    insurers = (
        LookupTable(code_indices, "code")
        .attach(movements)
        .groupBy("insurer")
        .agg(
            sort_array(collect_list(struct("index", "cents"))).alias("moved"),
            F.max("cents").alias("largest"),
        )
    )
    # Scale whole cents by the maximum first so that proportional insurers get bit-identical mixes.
    scaled = transform("moved.cents", lambda cents: cents / col("largest"))
    mix = arrays_zip("moved.index", l2_normalize(scaled)).cast(_MIX_SCHEMA)
    return insurers.select("insurer", mix.alias("mix"))


def find_peers(mixes: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each insurer's nearest neighbours by account mix; see ``nearest_neighbours``."""
    neighbours = nearest_neighbours(mixes.toDF("id", "vector"), n_peers)
    return neighbours.withColumnsRenamed({"id": "insurer", "neighbour": "peer"})


def cluster_insurers(mixes: DataFrame, n_segments: int = 6) -> DataFrame:
    """Cluster insurers with k-means and compute each one's distance to its segment centroid."""
    mixes = stage(mixes)
    if mixes.isEmpty():
        return mixes.select(
            "insurer", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    (max_index,) = mixes.agg(F.max(array_max("mix.index"))).first()
    vector = _sparse_vector(max_index + 1)
    features = mixes.withColumn("features", vector)
    # Deduplicate mixes into weighted points, and sort them for deterministic initialization.
    points = (
        mixes.groupBy("mix")
        .count()
        .sortWithinPartitions("mix")
        .withColumn("features", vector)
    )
    kmeans = KMeans(
        k=n_segments,
        maxIter=100,
        seed=_SEED,
        weightCol="count",
        predictionCol="segment",
    )
    assignments = kmeans.fit(stage(points)).transform(features).drop("features")
    assignments = _fill_empty_segments(stage(assignments), n_segments)
    return _with_centroid_distances(assignments).select(
        "insurer", "segment", "distance"
    )


def _sparse_vector(size: int) -> Column:
    """Convert ``mix`` to a sparse vector, which Spark ML only builds from its serialized form."""
    fields = (lit(0), lit(size), col("mix.index"), col("mix.value"))
    serialized = struct(
        *(f.alias(name) for f, name in zip(fields, VectorUDT.sqlType().names))
    )
    wrapper_schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(serialized.alias("vector"))), wrapper_schema)[
        "vector"
    ]


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Add the Euclidean ``distance`` to the centroid, handling codes absent from a mix in bulk."""
    coordinates = assignments.select("insurer", "segment", inline("mix"))
    # Safe to broadcast: this and the totals below have one row per segment.
    sizes = broadcast(assignments.groupBy("segment").count())
    sums = coordinates.groupBy("segment", "index").agg(F.sum("value").alias("sum"))
    centroids = sums.join(sizes, "segment").selectExpr(
        "segment", "index", "sum / count AS mean"
    )
    centroids = LookupTable(centroids, "segment", "index")
    sum_squares = F.sum(F.pow("mean", 2))
    totals = centroids.table.groupBy("segment").agg(
        sum_squares.alias("square"), count("*").alias("n")
    )

    partial_sums = (
        centroids.attach(coordinates)
        .groupBy("insurer")
        .agg(
            F.sum(F.pow(col("value") - col("mean"), 2)).alias("own"),
            sum_squares.alias("covered"),
        )
    )
    joined = assignments.join(partial_sums, "insurer").join(
        broadcast(totals), "segment"
    )
    absent_term = when(F.size("mix") < col("n"), F.abs(col("square") - col("covered")))
    distance = sqrt(col("own") + absent_term.otherwise(0))
    return joined.select(*assignments.columns, distance.alias("distance"))


def _fill_empty_segments(assignments: DataFrame, n_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the mix farthest from its current centroid."""
    while True:
        has_distinct_mixes = (F.min("mix") != F.max("mix")).alias("is_varied")
        populated = dict(
            assignments.groupBy("segment").agg(has_distinct_mixes).collect()
        )
        splittable = [segment for segment, can_split in populated.items() if can_split]
        if len(populated) == n_segments or not splittable:
            segment_index = array_position(lit(sorted(populated)), col("segment")) - 1
            return assignments.withColumn("segment", segment_index.cast("int"))
        candidates = _with_centroid_distances(
            assignments.where(col("segment").isin(splittable))
        )
        (farthest_hash,) = (
            candidates.orderBy(desc("distance"), "mix").select(xxhash64("mix")).first()
        )
        empty_segment = min(set(range(n_segments)) - set(populated))
        new_segment = when(xxhash64("mix") == farthest_hash, empty_segment).otherwise(
            col("segment")
        )
        assignments = assignments.withColumn("segment", new_segment)


def predict_modalities(
    mixes: DataFrame,
    registry: DataFrame,
    max_training_insurers: int = MAX_TRAINING_INSURERS,
) -> DataFrame:
    """Predict each insurer's modality from its mix with a random forest.

    ``role`` is ``train`` (eligible for training), ``test`` (held out) or ``unknown`` (unlabelled).
    The model is fitted on at most ``max_training_insurers``, sampled by hash.
    """
    role = (
        when(col("modalidade").isNull(), "unknown")
        .when(right("insurer", lit(1)).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    mixes = stage(mixes)
    labelled = mixes.join(get_latest_records(registry, "modalidade"), "insurer", "left")
    insurers = stage(
        labelled.select(
            "insurer",
            role.alias("role"),
            "modalidade",
            _forest_features(mixes).alias("features"),
        )
    )
    output_columns = ["insurer", "role", "modalidade"]
    # Bootstrap sampling depends on row order, so sort to make training reproducible.
    by_hash = insurers.where(col("role") == "train").orderBy(xxhash64("insurer"))
    training = stage(by_hash.limit(max_training_insurers))
    if training.isEmpty():
        return insurers.select(
            *output_columns, lit(None).cast("string").alias("predicted")
        )

    indexer = StringIndexer(inputCol="modalidade", outputCol="label").fit(training)
    if len(indexer.labels) == 1:
        return insurers.select(
            *output_columns, lit(indexer.labels[0]).alias("predicted")
        )
    classifier = RandomForestClassifier(numTrees=30, maxDepth=7, seed=_SEED)
    model = stage_model(
        training.sparkSession, classifier.fit(indexer.transform(training))
    )
    predictions = model.transform(insurers)
    predicted = lit(indexer.labels)[col("prediction").cast("int")]
    return predictions.select(*output_columns, predicted.alias("predicted"))


def _forest_features(mixes: DataFrame) -> Column:
    """Build a vector in which each feature is the L2 norm of the mix entries mapped to it."""

    def to_feature_index(index: Column) -> Column:
        bucket = (
            _N_DEDICATED_FEATURES + (index - _N_DEDICATED_FEATURES) % _N_POOLED_FEATURES
        )
        return when(index < _N_DEDICATED_FEATURES, index).otherwise(bucket)

    def compute_norm(feature: Column) -> Column:
        feature_entries = F.filter(
            "mix", lambda entry: to_feature_index(entry["index"]) == feature
        )
        return sqrt(squared_norm(feature_entries["value"]))

    (max_index,) = mixes.agg(
        F.max(array_max(transform("mix.index", to_feature_index)))
    ).first()
    return array_to_vector(
        transform(sequence(lit(0), lit(max_index or 0)), compute_norm)
    )
