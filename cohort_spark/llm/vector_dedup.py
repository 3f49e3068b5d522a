"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length with a cosine of at least 0.95 are at most sqrt(0.1) apart. They are
sorted by the grid cells, of that width, in which their leading principal coordinates lie.
The sorted sequence is cut into intervals; two intervals are joined only if their bounding
boxes are near enough, and each join halves its intervals recursively, skipping distant
halves, until small tiles are compared by a matrix product. Exact copies are folded first.
A tile yields link counts and components, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.components import connected_components
from cohort_spark.llm.shared import stored
from cohort_spark.llm.vectors import matrix, usable
from cohort_spark.sources.tables import read_table

COSINE = 0.95
LEADING = 6
INTERVAL = 4096
TILE = 512
#: Vectors that give the principal directions. These only set the order, not the result.
SAMPLE = 4000


def _boxes_apart(low_a, high_a, low_b, high_b) -> float:
    gap = np.maximum(0, np.maximum(low_b - high_a, low_a - high_b))
    return float(gap @ gap)


def join_intervals(a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray,
                   cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(links of each row of a, links of each row of b, component label of all rows, b after
    a). ``same`` joins an interval with itself; then links of b stay 0."""
    reach = 2 - 2 * cosine + 1e-9
    links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    shift = 0 if same else len(a)
    label = np.arange(len(a) + (0 if same else len(b)))
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or _boxes_apart(lead_a[i:j].min(axis=0), lead_a[i:j].max(axis=0), lead_b[k:m].min(axis=0), lead_b[k:m].max(axis=0)) > reach:
            continue
        if max(j - i, m - k) > TILE:
            if j - i >= m - k:
                half = (i + j) // 2
                todo += [(i, half, k, m), (half, j, k, m)]
            else:
                half = (k + m) // 2
                todo += [(i, j, k, half), (i, j, half, m)]
            continue
        near = a[i:j] @ b[k:m].T >= cosine
        links_a[i:j] += near @ copies_b[k:m]
        if not same:
            links_b[k:m] += copies_a[i:j] @ near
        x, y = np.nonzero(near)
        x, y = x + i, y + k + shift
        while len(x):
            one, two = label[x], label[y]
            apart = one != two
            x, y, one, two = x[apart], y[apart], one[apart], two[apart]
            np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
            while not np.array_equal(label[label], label):
                label = label[label]
    return links_a, links_b, label


def _intervals(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack a sorted partition into intervals, each with the box of its leading coordinates."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    for at in range(0, table.num_rows if table else 0, INTERVAL):
        part = table.slice(at, INTERVAL).combine_chunks()
        lead = matrix(part.column("lead").combine_chunks(), axes.shape[1])
        yield pa.RecordBatch.from_arrays(
            [part.column("digest").combine_chunks().slice(0, 1), pa.array([part.column("digest").to_numpy().tobytes()], pa.binary()),
             pa.array([part.column("copies").to_numpy().tobytes()], pa.binary()),
             pa.array([matrix(part.column("unit").combine_chunks(), axes.shape[0]).tobytes()], pa.binary()), pa.array([lead.tobytes()], pa.binary()),
             pa.array([lead.min(axis=0).tolist()]), pa.array([lead.max(axis=0).tolist()])],
            names=["interval", "digests", "copies", "units", "leads", "low", "high"])


def _joined(batches: Iterator[pa.RecordBatch], width: int, leading: int, cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sides = []
            for s in ("a", "b"):
                digest, copies = (np.frombuffer(row[f"{s}_{c}"], np.int64) for c in ("digests", "copies"))
                sides.append((digest, copies, np.frombuffer(row[f"{s}_units"]).reshape(-1, width), np.frombuffer(row[f"{s}_leads"]).reshape(-1, leading)))
            (ids_a, copies_a, a, lead_a), (ids_b, copies_b, b, lead_b) = sides
            same = row["a_interval"] == row["b_interval"]
            links_a, links_b, label = join_intervals(a, b, lead_a, lead_b, copies_a, copies_b, cosine, same)
            ids, links = (ids_a, links_a) if same else (np.concatenate((ids_a, ids_b)), np.concatenate((links_a, links_b)))
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[label][some]), pa.array(links[some])], names=["digest", "first", "links"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different length. Repeated rows link with each other. A row
    with a null id is kept only if its component has no other id."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))
    rows = rows.withColumn("digest", F.when(usable(F.col("vector")) & (largest > 0), F.xxhash64("vector")))
    scaled = F.transform("vector", lambda x: x / largest)
    length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda s, x: s + x * x))
    distinct = rows.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    distinct = distinct.withColumn("scaled", scaled).withColumn(
        "length", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))).select(
        "digest", "first_id", "copies", F.transform("scaled", lambda x: x / F.col("length")).alias("unit"))
    distinct = stored(distinct, "distinct-vectors")
    found = None
    for width, count in sorted(map(tuple, distinct.groupBy(F.size("unit")).count().collect())):
        part = _links(distinct.where(F.size("unit") == width), width, count, cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    classes = connected_components(found.select("digest", "first"))
    links = found.groupBy("digest").agg((F.sum("links") - 1).alias("n_links"))
    labels = distinct.select("digest", "first_id").join(links, "digest").join(classes.withColumnRenamed("node", "digest"), "digest", "left")
    labels = labels.withColumn("component", F.coalesce("component", "digest"))
    least = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labels.join(least, "component").select("digest", "n_links", "component_id")
    joined = rows.select("id", F.coalesce("digest", F.xxhash64("id")).alias("digest"), F.col("digest").isNotNull().alias("linked")).join(labels, "digest", "left")
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_col), F.when(F.col("linked"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _links(distinct: DataFrame, width: int, count: int, cosine: float) -> DataFrame:
    """(digest, first, links): link counts, own copies included, and edges to a component's
    first vector, from each joined pair of intervals."""
    leading = min(LEADING, width)
    sample = distinct.where(F.pmod("digest", F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / count)).select("unit").toPandas()
    units = np.stack(sample["unit"].to_numpy()) if len(sample) else np.eye(width)
    axes = np.linalg.eigh(np.cov(units.T).reshape(width, width) if len(units) > 1 else np.eye(width))[1][:, ::-1][:, :leading].copy()
    reach = math.sqrt(2 - 2 * cosine)

    @F.pandas_udf("array<double>")
    def lead(unit):
        return type(unit)(list(np.stack(unit.to_numpy()) @ axes) if len(unit) else [], dtype=object)

    ordered = distinct.select("digest", "copies", "unit", lead("unit").alias("lead"))
    cells = [F.floor(F.element_at("lead", i + 1) / reach) for i in range(leading)]
    ordered = stored(ordered.withColumn("cell", F.array(*cells)), "grid-cells")
    intervals = ordered.repartitionByRange(-(-count // INTERVAL), "cell", "digest").sortWithinPartitions("cell", "digest")
    intervals = stored(intervals.mapInArrow(
        lambda b: _intervals(b, axes), "interval long, digests binary, copies binary, units binary, leads binary, low array<double>, high array<double>"), "intervals")
    box = intervals.select("interval", "low", "high")
    gap = F.zip_with(F.zip_with("b_low", "a_high", lambda x, y: x - y), F.zip_with("a_low", "b_high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gap, F.lit(0.0), lambda s, x: s + x * x) <= 2 - 2 * cosine + 1e-9
    name = lambda df, s: df.toDF(*[f"{s}_{c}" for c in df.columns])
    pairs = name(box, "a").join(name(box, "b"), (F.col("a_interval") <= F.col("b_interval")) & near).select("a_interval", "b_interval")
    body = intervals.drop("low", "high")
    pairs = pairs.join(name(body, "a"), "a_interval").join(name(body, "b"), "b_interval")
    return pairs.mapInArrow(lambda b: _joined(b, width, leading, cosine), "digest long, first long, links long")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
