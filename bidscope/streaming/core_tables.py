"""Core tables kept current while exports arrive as streams, in any order.

Every micro-batch is stored as it came, in a folder of its own, so a batch that is replayed
after a crash replaces itself. Records therefore wait in these folders until the records they
refer to have come. The core tables follow from what was received: they are ordinary tables
partitioned by a hash of the key, and a run rewrites only the partitions that hold new records or
records whose parents are new. Batches are recorded as merged after all tables are written, so an
interrupted run is simply done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions import rules as R
from bidscope.operators import staging as S
from bidscope.session import shared_dir
from bidscope.sources.tables import read_if_written, table_path

#: Partitions of each core table. More of them mean smaller rewrites for large tables.
BUCKETS = 16
EXPORTS = ["procurements_raw", "participants_raw", "contracts_raw", "bids_raw"]


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class CoreTables:
    """The folder with received batches and core tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def receive(self, export: str, source: str) -> None:
        """Store the batches of an export that have arrived since the last run."""
        schema = self.spark.read.parquet(source).schema
        target = f"{self.folder}/received/{export}"

        def keep(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{target}/arrival={number}")

        # Read as a pattern, since a table may be a folder of files or a single file.
        self.spark.readStream.schema(schema).parquet(f"{source}*").writeStream.foreachBatch(keep).option(
            "checkpointLocation", f"{self.folder}/checkpoints/{export}").trigger(availableNow=True).start().awaitTermination()

    def received(self, export: str, source: str) -> DataFrame:
        rows = read_if_written(self.spark, f"{self.folder}/received/{export}")
        return self.spark.read.parquet(source).limit(0).withColumn("arrival", F.lit(0)) if rows is None else rows

    def table(self, name: str, like: DataFrame) -> DataFrame:
        rows = read_if_written(self.spark, f"{self.folder}/core/{name}")
        return like.limit(0) if rows is None else rows.drop("bucket")

    def rewrite(self, name: str, key: str, rows: DataFrame, changed: DataFrame) -> DataFrame:
        """Write the partitions of the keys in ``changed`` anew from ``rows``, all rows the table should have."""
        buckets = [r[0] for r in changed.select(_bucket(F.col(changed.columns[0]))).distinct().collect()]
        if buckets:
            rows.withColumn("bucket", _bucket(F.col(key))).filter(F.col("bucket").isin(buckets)).repartition("bucket").write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.folder}/core/{name}")
        return self.table(name, rows)

    def log_rejects(self, rejects: DataFrame) -> None:
        known = read_if_written(self.spark, f"{self.folder}/rejects")
        (rejects if known is None else rejects.subtract(known)).write.mode("append").parquet(f"{self.folder}/rejects")


def core_tables_stream(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Take in what has arrived of the four exports below ``base`` and bring the core tables up to date.

    Returns per table its rows and how many keys wait for a parent. A parent can still come if its
    procurement id isn't blank and its INN has 10 or 12 digits; other rows are rejected.
    """
    shared_dir(spark)
    store = CoreTables(spark, folder)
    every, new, arrivals = {}, {}, []
    merged = read_if_written(spark, f"{store.folder}/merged")
    for export in EXPORTS:
        store.receive(export, table_path(base, export))
        rows = store.received(export, table_path(base, export))
        done = [] if merged is None else [r[0] for r in merged.filter(F.col("export") == export).select("arrival").distinct().collect()]
        every[export], new[export] = rows.drop("arrival"), rows.filter(~F.col("arrival").isin(done)).drop("arrival")
        arrivals += [(export, r[0]) for r in rows.select("arrival").distinct().collect() if r[0] not in done]
    procurements_raw, participants_raw, contracts_raw, bids_raw = (every[e] for e in EXPORTS)

    store.log_rejects(S.staging_rejects(new["procurements_raw"], new["participants_raw"]))
    new_ids = S.procurement_keys(new["procurements_raw"]).checkpoint()
    new_firms = S.participant_keys(new["participants_raw"]).checkpoint()
    procurements = store.rewrite("procurements", "procurement_id", S.normalize_procurements(procurements_raw), new_ids)
    participants = store.rewrite("participants", "participant_inn", S.merge_participants(participants_raw), new_firms)
    ids, firms = procurements.select("procurement_id"), participants.select("participant_inn")

    def changed(export: str, key: str, procurement: str, inn: str) -> DataFrame:
        """Keys of new rows and of rows whose parents are new."""
        keyed = every[export].select(R.blank_to_null(key).alias("_key"), F.trim(procurement).alias("procurement_id"), R.digits_only(inn).alias("participant_inn"))
        own = new[export].select(R.blank_to_null(key).alias("_key"))
        return own.unionByName(keyed.join(new_ids, "procurement_id", "left_semi").select("_key")).unionByName(
            keyed.join(new_firms, "participant_inn", "left_semi").select("_key")).filter(F.col("_key").isNotNull())

    participations = store.rewrite(
        "participations", "procurement_id", S.normalize_participations(participants_raw, ids, firms),
        changed("participants_raw", "procurement_id", "procurement_id", "participant_inn"))
    contracts = store.rewrite("contracts", "contract_id", S.normalize_contracts(contracts_raw, ids, firms),
                              changed("contracts_raw", "contract_id", "procurement_id", "supplier_inn"))
    bids = store.rewrite("bids", "bid_id", S.normalize_bids(bids_raw, ids, firms), changed("bids_raw", "bid_id", "procurement_id", "participant_inn"))
    if arrivals:
        spark.createDataFrame(arrivals, "export string, arrival long").coalesce(1).write.mode("append").parquet(f"{store.folder}/merged")

    named, firm = R.blank_to_null("procurement_id").isNotNull(), R.is_valid_inn(R.digits_only("participant_inn"))
    optional = (F.col("procurement_id").isNull() | named) & (F.col("supplier_inn").isNull() | R.is_valid_inn(R.digits_only("supplier_inn")))

    def waiting(rows: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
        wanted = rows.select(*[value.alias(name) for name, value in keys.items()]).dropna().distinct()
        return wanted.join(table.select(*keys), list(keys), "left_anti").agg(F.count(F.lit(1)).alias("waiting"))

    none = spark.range(1).select(F.lit(0).cast("bigint").alias("waiting"))
    counts = [
        ("procurements", procurements, none), ("participants", participants, none),
        ("participations", participations, waiting(participants_raw.filter(named & firm), participations,
                                                   procurement_id=R.blank_to_null("procurement_id"), participant_inn=R.digits_only("participant_inn"))),
        ("contracts", contracts, waiting(contracts_raw.filter(optional), contracts, contract_id=R.blank_to_null("contract_id"))),
        ("bids", bids, waiting(bids_raw.filter(named & firm), bids, bid_id=R.blank_to_null("bid_id")))]
    result = None
    for name, table, late in counts:
        row = table.agg(F.count(F.lit(1)).alias("row_count")).crossJoin(late).select(F.lit(name).alias("table_name"), "row_count", "waiting")
        result = row if result is None else result.unionByName(row)
    return result
