"""Interval operators: binned range join and exact k-nearest by position.

Open-source Spark has no range-join strategy, and a plain theta join between two large
interval tables becomes a broadcast nested loop or a cartesian product. Both operators
here turn the problem into equi-joins that Spark can hash-partition:

* ``overlap_join`` assigns every interval to the fixed-width bins it touches and joins on
  (chrom, bin); each overlapping pair is reported only in the bin holding the larger of
  the two starts, so no de-duplication shuffle is needed.
* ``k_nearest`` numbers records along each chromosome (per-bin counts, a small prefix
  sum over bins, then a row number inside each bin) and fetches, for every site, the k
  records just before and the k just after it by an equi-join on ranges of that ordinal.
  Those 2k candidates are ranked inside the site's row, so they are never shuffled, and no
  window spans a whole chromosome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sites with so many successive counts of earlier records share the records fetched for them.
SHELF = 32


def _bin_span(start, end, width: int):
    """Bins touched by [start, end); an empty or inverted span touches bin(start)."""
    first = F.floor(start / F.lit(width)).cast("long")
    last = F.floor(F.greatest(start, end - 1) / F.lit(width)).cast("long")
    return F.sequence(first, last)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    chrom: str = "chrom",
    start: str = "start",
    end: str = "end",
    width: int = 2000,
    left_prefix: str = "l_",
    right_prefix: str = "r_",
) -> DataFrame:
    """All pairs with equal chrom and half-open overlap l.start < r.end and r.start < l.end.

    Columns of each side come out prefixed. Rows with a null start or end take no part.
    """
    lcols = [F.col(c).alias(left_prefix + c) for c in left.columns]
    rcols = [F.col(c).alias(right_prefix + c) for c in right.columns]
    lch, lst, len_ = (left_prefix + chrom, left_prefix + start, left_prefix + end)
    rch, rst, ren = (right_prefix + chrom, right_prefix + start, right_prefix + end)
    lb = (
        left.where(F.col(start).isNotNull() & F.col(end).isNotNull() & F.col(chrom).isNotNull())
        .select(*lcols)
        .withColumn("_bin", F.explode(_bin_span(F.col(lst), F.col(len_), width)))
    )
    rb = (
        right.where(F.col(start).isNotNull() & F.col(end).isNotNull() & F.col(chrom).isNotNull())
        .select(*rcols)
        .withColumn("_rbin", F.explode(_bin_span(F.col(rst), F.col(ren), width)))
    )
    joined = lb.join(rb, (F.col(lch) == F.col(rch)) & (F.col("_bin") == F.col("_rbin")))
    owner = F.floor(F.greatest(F.col(lst), F.col(rst)) / F.lit(width)).cast("long")
    return joined.where(
        (F.col(lst) < F.col(ren)) & (F.col(rst) < F.col(len_)) & (F.col("_bin") == owner)
    ).drop("_bin", "_rbin")


def k_nearest(
    sites: DataFrame,
    records: DataFrame,
    k: int,
    width: int = 1_000_000,
) -> DataFrame:
    """For each site (chrom, start) the k records (chrom, start, rid) nearest by |start
    difference|, ties by rid then record start. Output: chrom, start, rank, rid,
    record_start, distance. Both inputs must already be distinct.
    """
    rec = records.select("chrom", F.col("start").alias("pos"), "rid").withColumn(
        "_b", F.floor(F.col("pos") / F.lit(width)).cast("long")
    )
    site = sites.select("chrom", F.col("start").alias("pos")).withColumn(
        "_b", F.floor(F.col("pos") / F.lit(width)).cast("long")
    )

    # Prefix sums over bins: a tiny table (one row per occupied bin).
    rec_bins = rec.groupBy("chrom", "_b").agg(F.count(F.lit(1)).alias("_n"))
    site_bins = site.select("chrom", "_b").distinct().withColumn("_n", F.lit(0).cast("long"))
    bins = rec_bins.unionByName(site_bins).groupBy("chrom", "_b").agg(F.sum("_n").alias("_n"))
    wchrom = Window.partitionBy("chrom").orderBy("_b")
    bins = bins.select(
        "chrom",
        "_b",
        F.coalesce(
            F.sum("_n").over(wchrom.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )

    # Record ordinals along the chromosome in two tie orders.
    wbin = Window.partitionBy("chrom", "_b")
    rec_ord = rec.join(bins, ["chrom", "_b"]).select(
        "chrom",
        "pos",
        "rid",
        (F.col("_offset") + F.row_number().over(wbin.orderBy("pos", F.col("rid").desc())))
        .alias("g_desc"),
        (F.col("_offset") + F.row_number().over(wbin.orderBy("pos", "rid"))).alias("g_asc"),
    )

    # Records at or before each site: running count over a union inside each bin.
    tagged = rec.select("chrom", "_b", "pos", F.lit(1).alias("_is_rec")).unionByName(
        site.select("chrom", "_b", "pos", F.lit(0).alias("_is_rec"))
    )
    run = F.sum("_is_rec").over(
        wbin.orderBy("pos", F.col("_is_rec").desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    site_l = (
        tagged.withColumn("_run", run)
        .where(F.col("_is_rec") == 0)
        .join(bins, ["chrom", "_b"])
        .select("chrom", "pos", (F.col("_offset") + F.col("_run")).alias("_L"))
    )

    # A record is wanted by the sites with its ordinal or up to k - 1 more records before them,
    # or with up to k fewer. Sites with like counts share one row with the records they want.
    def wanted_by(ordinal: str, least, most) -> DataFrame:
        shelves = F.sequence(F.floor(F.greatest(F.lit(0), least) / SHELF), F.floor(most / SHELF))
        return rec_ord.select("chrom", F.explode(shelves).alias("_shelf"), F.struct(F.col(ordinal).alias("g"), "rid", "pos").alias(ordinal))

    before = wanted_by("g_desc", F.col("g_desc"), F.col("g_desc") + k - 1)
    after = wanted_by("g_asc", F.col("g_asc") - k, F.col("g_asc") - 1)
    shelves = before.unionByName(after, allowMissingColumns=True).groupBy("chrom", "_shelf").agg(
        F.sort_array(F.collect_list("g_desc")).alias("before"), F.sort_array(F.collect_list("g_asc")).alias("after"))
    # An explicit number of partitions: ranking takes longer than the few bytes of a site suggest.
    n = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    on_shelf = site_l.withColumn("_shelf", F.floor(F.col("_L") / SHELF)).repartition(n, "chrom", "_shelf").join(shelves, ["chrom", "_shelf"])
    # Ordinals on a shelf have no gaps, so places in its lists follow from them.
    def places(side: str, least) -> Column:
        first = F.coalesce(F.get(side, F.lit(0))["g"], F.lit(1))
        start = F.greatest(least, first)
        length = F.when(F.lit(side == "before"), F.greatest(F.lit(0), F.col("_L") - start + 1)).otherwise(k)
        return F.slice(side, (start - first + 1).cast("int"), length.cast("int"))

    wanted = F.concat(places("before", F.col("_L") - k + 1), places("after", F.col("_L") + 1))
    nearest = F.sort_array(F.transform(wanted, lambda r: F.struct(F.abs(F.col("pos") - r["pos"]).alias("distance"), r["rid"].alias("rid"), r["pos"].alias("record_start"))))
    ranked = on_shelf.select("chrom", F.col("pos").alias("start"), F.posexplode(F.slice(nearest, 1, k)).alias("_place", "_near"))
    return ranked.select("chrom", "start", (F.col("_place") + 1).alias("rank"), "_near.rid", "_near.record_start", "_near.distance")
