"""Load jobs: staged JSONL lines into a deduplicated Parquet product dataset with an id ledger.

One load run:

    lines -> parse and validate -> shard by position among the run's valid rows
          -> keep the last valid row per id -> project (lite or raw)
          -> drop ids the ledger holds -> append data -> append ledger

The run's parsed lines and new rows are checkpointed to the cluster's shared checkpoint folder,
so each is computed once and a lost executor never forces a re-parse of the input.  The
dataset is the truth: a run marks itself pending before writing data and done after the
ledger update; a pending run found later makes the next run rebuild the ledger from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import json as J
from vitrine.functions.text import clean_text, trim_ws
from vitrine.operators import catalog as K
from vitrine.operators import staging as S
from vitrine.operators.ledger import filter_unseen as drop_seen
from vitrine.operators.ledger import ledger_ids
from vitrine.session import checkpoint_root, configure, work_dir
from vitrine.sources import storage
from vitrine.sources.dataset import ProductDataset, read_dataset, write_dataset
from vitrine.sources.tables import SCHEMAS, read_stream_table, read_table, table_path

LITE_WITH_BATCH = T.StructType(S.LITE_SCHEMA.fields + [T.StructField("batch", T.IntegerType())])
REJECT_COLUMNS = ("line_seq", "batch", "file_name", "line", "outcome")


class InterruptedRun(RuntimeError):
    """Raised by a run that was asked to stop before one of its steps."""


#: The steps of an append run that change stored state, in order.
STEPS = ("data", "ledger", "rejects", "report", "done")


def raw_schema(extra_keys: Sequence[str], partition_by: Sequence[str] = ()) -> T.StructType:
    fields = [T.StructField(c, S.RECORD_TYPES[c]) for c in S.RECORD_COLUMNS]
    fields += [T.StructField(name, T.StringType()) for name in S.raw_column_names(extra_keys).values()]
    fields.append(T.StructField("shard", T.IntegerType()))
    known = {f.name for f in fields}
    fields += [T.StructField(c, T.StringType()) for c in partition_by if c not in known]
    return T.StructType(fields)


# ---------------------------------------------------------------- building rows

def staged(spark: SparkSession, tables: str, batch: int | None = None) -> DataFrame:
    """Parsed staged lines, optionally of one batch (filtered before parsing)."""
    configure(spark)
    lines = read_table(spark, tables, "staged_records")
    if batch is not None:
        lines = lines.filter(F.col("batch") == batch)
    return S.parse_staged(lines)


def run_rows(parsed: DataFrame, mode: str = "lite", extra_keys: Sequence[str] = (),
             by: Sequence[str] = ("batch",), keep: Sequence[str] = ()) -> DataFrame:
    """Rows a run writes before the ledger check: valid, sharded per run, last row per id.

    ``by`` names the run column(s); an empty ``by`` treats all lines as one run.  ``keep``
    carries extra columns (such as ``batch``) after the projected ones.  Lines are numbered and
    deduplicated by their keys alone; only the rows that stay are fetched whole.
    """
    valid = S.valid_rows(parsed)
    sharded = S.shard_numbers(valid.select(*by, "line_seq", "id"), by=by)
    kept = S.keep_last(sharded, keys=list(by) + ["id"]).select("line_seq", "shard")
    last = valid.join(kept, "line_seq")
    if mode == "lite":
        out = S.project_lite(last, leading=())
        return last.select(*out.columns, *keep) if keep else out
    if mode == "raw":
        return S.project_raw(last, extra_keys, trailing=keep)
    raise ValueError(f"unknown mode {mode!r}; use 'lite' or 'raw'")


@dataclass
class RunReport:
    run: str
    batch: int | None
    lines: int
    rejected: int
    valid: int
    appended: int

    @property
    def skipped(self) -> int:
        return self.valid - self.appended

    def as_row(self) -> dict:
        return {"run": self.run, "batch": self.batch, "lines": self.lines,
                "rejected": self.rejected, "valid": self.valid, "appended": self.appended,
                "skipped": self.skipped}


def ingest_run(
    lines: DataFrame,
    dataset: ProductDataset,
    run: str,
    append: bool,
    mode: str = "lite",
    extra_keys: Sequence[str] | None = None,
    codec: str = "snappy",
    partition_by: Sequence[str] = (),
    keep_batch: bool = False,
    batch: int | None = None,
    seed_ledger: DataFrame | None = None,
    stop_before: str | None = None,
) -> RunReport | None:
    """Load one run of staged lines into ``dataset``; returns its counts.

    ``append=False`` replaces the dataset and its ledger.  ``seed_ledger`` supplies ids loaded
    elsewhere when the dataset has no ledger yet.  A run already marked done is skipped, so
    replaying it adds nothing; one that stopped is run again and adds what is missing.
    ``stop_before`` names one of ``STEPS`` and raises ``InterruptedRun`` before it, to exercise
    that.
    """
    checkpoint_root(lines.sparkSession)
    if append and run in done_runs(dataset):
        return None
    parsed = S.parse_staged(lines)
    if mode == "lite":
        parsed = parsed.drop("_object")  # unknown keys are only read in raw mode
    return load_parsed(parsed.checkpoint(), dataset, run, append, mode, extra_keys, codec, partition_by,
                       keep_batch, batch, seed_ledger, stop_before)


def load_parsed(
    parsed: DataFrame,
    dataset: ProductDataset,
    run: str,
    append: bool,
    mode: str = "lite",
    extra_keys: Sequence[str] | None = None,
    codec: str = "snappy",
    partition_by: Sequence[str] = (),
    keep_batch: bool = False,
    batch: int | None = None,
    seed_ledger: DataFrame | None = None,
    stop_before: str | None = None,
) -> RunReport:
    """``ingest_run`` from typed rows with an ``outcome`` on, which are saved or cheap to read."""
    def reached(step: str) -> None:
        if step == stop_before:
            raise InterruptedRun(f"{run} before {step}")

    spark = parsed.sparkSession
    if mode == "raw" and extra_keys is None:
        extra_keys = S.discover_extra_keys(S.valid_rows(parsed))
    extra_keys = list(extra_keys or [])
    if mode == "lite":
        bad = [c for c in partition_by if c not in S.LITE_COLUMNS and c != "batch"]
        if bad:
            raise ValueError(f"partition columns not available in lite mode: {', '.join(bad)}")
    schema = dataset_schema(mode, extra_keys, partition_by, keep_batch)
    if append:
        dataset.recover(schema, seed_ledger)
    rows = run_rows(parsed, mode, extra_keys, by=("batch",) if keep_batch else (),
                    keep=("batch",) if keep_batch else ())
    for c in partition_by:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    if append:
        rows = drop_seen(rows, dataset.ledger())
    new = rows.checkpoint()
    appended = new.count()
    counts = parsed.agg(
        F.count_if(F.col("outcome") != "blank").alias("lines"),
        F.count_if(~F.col("outcome").isin("blank", "valid")).alias("rejected"),
        F.count_if(F.col("outcome") == "valid").alias("valid"),
    ).first()
    if append:
        dataset.mark_pending(run)
        reached("data")
        write_dataset(new, dataset.path, append=True, codec=codec, partition_by=partition_by)
        reached("ledger")
        if appended > 0:
            dataset.append_ledger(new.select("id"))
        if keep_batch and batch is not None:  # with what an interrupted attempt had written
            stored = read_dataset(spark, dataset.path, schema).filter(F.col("batch") == batch)
            appended = stored.join(parsed.select("id").distinct(), "id", "left_semi").count()
    else:
        write_dataset(new, dataset.path, append=False, codec=codec, partition_by=partition_by)
        dataset.write_ledger(new.select("id"))
    report = RunReport(run, batch, counts["lines"], counts["rejected"], counts["valid"], appended)
    rejects = parsed.filter(~F.col("outcome").isin("blank", "valid")).select(*REJECT_COLUMNS)
    reached("rejects")
    dataset.set_rejects(run, rejects)
    reached("report")
    dataset.set_report(report.as_row())
    reached("done")
    dataset.mark_done(run)
    return report


def done_runs(dataset: ProductDataset) -> set[str]:
    names = storage.list_names(dataset.spark, f"{dataset.state}/runs")
    return {n[: -len(".done")] for n in names if n.endswith(".done")}


def dataset_schema(mode: str, extra_keys: Sequence[str], partition_by: Sequence[str],
                   keep_batch: bool) -> T.StructType:
    if mode == "lite":
        base = LITE_WITH_BATCH if keep_batch else S.LITE_SCHEMA
        return base
    schema = raw_schema(extra_keys, partition_by)
    if keep_batch:
        schema = T.StructType(schema.fields + [T.StructField("batch", T.IntegerType())])
    return schema


# ---------------------------------------------------------------- staged-line queries

def filter_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Typed product rows of the staged lines that pass validation."""
    return S.valid_rows(staged(spark, tables)).select(
        "line_seq", "batch", *S.RECORD_COLUMNS)


def validation_rejects_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Staged lines per batch and outcome (valid, or the first rule failed).

    The rejected lines themselves are kept in a quarantine table (file, position, text,
    outcome) in a fresh folder; the counts are computed from the same parsed lines.
    """
    parsed = staged(spark, tables).select(*REJECT_COLUMNS).checkpoint()
    rejects = parsed.filter(F.col("outcome") != "valid")
    rejects.write.mode("overwrite").parquet(work_dir(spark, "validation-rejects") + "/rejects")
    return parsed.groupBy("batch", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def jsonl_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine: non-blank staged lines that are not one JSON object."""
    p = staged(spark, tables).filter(F.col("outcome").isin("bad_json", "not_object"))
    return p.select("line_seq", "file_name", "line", F.col("outcome").alias("reason"))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Typed records of the lines that hold an object, with their payloads and other keys as JSON text."""
    objects = S.parse_staged(lines).filter(F.col("_object").isNotNull())
    members = objects.withColumn("_members", J.evaluated_once(J.members_as_written("_object")))
    sources = F.col("_members")[S.PAYLOAD_KEY]
    return members.select(
        "line_seq", "batch", *S.RECORD_COLUMNS, F.when(sources != "null", sources).alias("sources"),
        S.extra_values(F.col("_members"), [*S.RECORD_COLUMNS, S.PAYLOAD_KEY]).alias("extra"))


def scan_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of every staged JSON object line, unvalidated, with unknown keys."""
    configure(spark)
    return scan_lines(read_table(spark, tables, "staged_records")).orderBy("line_seq")


def valid_lines(spark: SparkSession, tables: str, keep_object: bool = False) -> DataFrame:
    """Valid staged rows, parsed once and checkpointed.

    Loads read them twice, for the keys and for the rows that stay; the checkpoint holds the small
    typed rows, so the JSON lines are parsed only once.
    """
    valid = S.valid_rows(staged(spark, tables))
    if not keep_object:
        valid = valid.drop("_object", "line")
    return valid.checkpoint()


def assign_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Round-robin shard of each valid row within its batch, by file position."""
    keys = S.valid_rows(staged(spark, tables)).select("line_seq", "batch", "id")
    return S.shard_numbers(keys)


def dedup_keep_last(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch and id, the last valid row's line position."""
    valid = S.valid_rows(staged(spark, tables)).select("batch", "id", "line_seq")
    return S.keep_last(valid, keys=("batch", "id")).select("batch", "id", "line_seq")


def first_lite_rows(spark: SparkSession, tables: str) -> DataFrame:
    return run_rows(valid_lines(spark, tables), "lite", by=())


def first_lite_load(spark: SparkSession, tables: str) -> DataFrame:
    """All staged lines as one lite load: the row each distinct id would get."""
    return first_lite_rows(spark, tables)


def project_mode_lite(spark: SparkSession, tables: str) -> DataFrame:
    """Lite projection of every valid row, with its shard."""
    sharded = S.assign_shards(valid_lines(spark, tables))
    return S.project_lite(sharded, leading=("line_seq",))


def project_mode_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Raw projection of every valid row: typed columns, unknown keys as text, shard."""
    valid = valid_lines(spark, tables, keep_object=True)
    keys = S.discover_extra_keys(valid)
    return S.project_raw(S.assign_shards(valid), keys, leading=("line_seq",))


def filter_unseen(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated rows per batch whose id the ledger does not hold."""
    kept = dedup_keep_last(spark, tables)
    ledger = ledger_ids(read_table(spark, tables, "loaded_ids"))
    return drop_seen(kept, ledger)


def shard_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per shard after deduplication of one lite load of all staged lines."""
    return first_lite_rows(spark, tables).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))


def _category_names(spark: SparkSession, tables: str) -> DataFrame:
    cats = K.categories_from_entries(read_table(spark, tables, "category_list"))
    return cats.groupBy("id").agg(F.min_by("name", "pos").alias("category_name"))


def unknown_product_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Category ids of valid staged rows that the category file does not define."""
    valid = S.valid_rows(staged(spark, tables)).filter(F.col("category_id").isNotNull())
    cats = K.categories_from_entries(read_table(spark, tables, "category_list")).select(
        F.col("id").alias("_cat"))
    unknown = valid.join(cats, valid["category_id"] == cats["_cat"], "left_anti")
    return unknown.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("products"))


def normalize_products(spark: SparkSession, tables: str, price_divisor: float = 1.0) -> DataFrame:
    """Clean product records: HTML-free text, category by name, price as a number."""
    rows = first_lite_rows(spark, tables)
    names = _category_names(spark, tables)
    cleaned = rows.select(
        "id", clean_text("name").alias("title"), clean_text("description").alias("description"),
        clean_text("brand").alias("brand"), "category_id",
        (F.col("price") / F.lit(float(price_divisor))).cast("double").alias("price"),
        "rating", "feedbacks",
    ).filter(F.col("title").isNotNull() & F.col("description").isNotNull())
    joined = cleaned.join(names, cleaned["category_id"] == names["id"], "left").drop(names["id"])
    return joined.select("id", "title", "description", "brand",
                         trim_ws("category_name").alias("category"), "price", "rating", "feedbacks")


def stale_loaded_products(spark: SparkSession, tables: str) -> DataFrame:
    """Loaded products whose version in a later run differs (the append-only load keeps the first).

    Uses the run semantics directly: a run appends its last valid row per id unless the id was
    in the initial ledger or appended by an earlier run.
    """
    valid = S.valid_rows(staged(spark, tables))
    kept = S.keep_last(valid.select("batch", "id", "line_seq", "name", "description", "price",
                                    "sale_price"), keys=("batch", "id"))
    ledger = ledger_ids(read_table(spark, tables, "loaded_ids"))
    candidates = drop_seen(kept, ledger)
    first = candidates.groupBy("id").agg(F.min_by(F.struct("*"), "batch").alias("l")).select("l.*")
    latest = kept.groupBy("id").agg(F.max_by(F.struct("*"), "batch").alias("r")).select("r.*")
    a, b = first.alias("a"), latest.alias("b")
    pair = a.join(b, F.col("a.id") == F.col("b.id")).filter(F.col("b.batch") > F.col("a.batch"))
    diffs = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c))
             for c in ("name", "description", "price", "sale_price")]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return pair.select(
        F.col("a.id").alias("id"), F.col("a.batch").alias("loaded_batch"),
        F.col("b.batch").alias("latest_batch"), F.col("a.price").alias("loaded_price"),
        F.col("b.price").alias("latest_price"), changed.alias("changed"),
    ).filter(F.size("changed") > 0)


def scan_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The id ledger as a set of text ids; empty if there is no ledger."""
    configure(spark)
    if not storage.exists(spark, table_path(tables, "loaded_ids")):
        return spark.createDataFrame([], SCHEMAS["loaded_ids"])
    return ledger_ids(read_table(spark, tables, "loaded_ids"))


def ledger_consistency_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that only the loaded dataset or only its ledger holds.

    ``interrupted`` marks ids of a load none of whose ids reached the ledger: it stopped
    between its data write and its ledger write.
    """
    configure(spark)
    ledger = scan_ledger(spark, tables).withColumn("known", F.lit(True))
    data = read_table(spark, tables, "loaded_products").select(F.col("id").cast("string").alias("id"), "load_id")
    marked = data.join(ledger, "id", "left")
    loads = marked.groupBy("load_id").agg(F.max("known").isNull().alias("interrupted"))
    unlisted = marked.filter(F.col("known").isNull() & F.col("id").isNotNull()).groupBy("id").agg(
        F.min("load_id").alias("load_id"))
    unlisted = unlisted.join(loads, "load_id", "left").select(
        "id", F.lit("ledger").alias("missing_from"), "load_id",
        F.coalesce("interrupted", F.lit(False)).alias("interrupted"))
    unstored = ledger.join(data, "id", "left_anti").select(
        "id", F.lit("dataset").alias("missing_from"), F.lit(None).cast("long").alias("load_id"),
        F.lit(False).alias("interrupted"))
    return unlisted.unionByName(unstored)


# ---------------------------------------------------------------- load runs

def _batch_lines(spark: SparkSession, tables: str, batch: int) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "staged_records").filter(F.col("batch") == batch)


def load_products_overwrite(spark: SparkSession, tables: str, codec: str = "snappy") -> DataFrame:
    """First load of batch 1 as a fresh lite dataset with its ledger; returns the dataset."""
    ds = ProductDataset(spark, work_dir(spark, "lite-load") + "/dataset")
    ingest_run(_batch_lines(spark, tables, 1), ds, "batch-1", append=False, codec=codec, batch=1)
    return read_dataset(spark, ds.path, S.LITE_SCHEMA)


def load_products_append(spark: SparkSession, tables: str, codec: str = "snappy") -> DataFrame:
    """Append run of batch 2 against the loaded-ids ledger; returns the rows it appended."""
    configure(spark)
    ds = ProductDataset(spark, work_dir(spark, "append-load") + "/dataset")
    seed = ledger_ids(read_table(spark, tables, "loaded_ids"))
    ingest_run(_batch_lines(spark, tables, 2), ds, "batch-2", append=True, codec=codec, batch=2,
               seed_ledger=seed)
    return read_dataset(spark, ds.path, S.LITE_SCHEMA)


def load_products_raw(spark: SparkSession, tables: str) -> DataFrame:
    """First load of batch 1 in raw mode (unknown keys kept); returns the dataset."""
    ds = ProductDataset(spark, work_dir(spark, "raw-load") + "/dataset")
    lines = _batch_lines(spark, tables, 1)
    keys = S.discover_extra_keys(S.valid_rows(S.parse_staged(lines)))
    ingest_run(lines, ds, "batch-1", append=False, mode="raw", extra_keys=keys, batch=1)
    return read_dataset(spark, ds.path, raw_schema(keys))


def sequential_runs(spark: SparkSession, tables: str, dataset: ProductDataset,
                    stop_run: int | None = None, stop_before: str = "ledger") -> None:
    """Load every staged batch in ascending order as one append run each.

    ``stop_run`` stops that run before one of its steps."""
    configure(spark)
    seed = ledger_ids(read_table(spark, tables, "loaded_ids"))
    lines = read_table(spark, tables, "staged_records")
    batches = [r["batch"] for r in lines.select("batch").distinct().orderBy("batch").collect()]
    for b in batches:
        ingest_run(lines.filter(F.col("batch") == b), dataset, f"batch-{b}", append=True,
                   keep_batch=True, batch=b, seed_ledger=seed,
                   stop_before=stop_before if b == stop_run else None)


def update_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger after loading every staged run on top of the loaded ids."""
    ds = ProductDataset(spark, work_dir(spark, "ledger-runs") + "/dataset")
    sequential_runs(spark, tables, ds)
    return ds.ledger().distinct()


def ingest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: lines read, rejected, valid, appended and skipped."""
    ds = ProductDataset(spark, work_dir(spark, "report-runs") + "/dataset")
    sequential_runs(spark, tables, ds)
    return ds.reports().select("batch", "lines", "rejected", "valid", "appended", "skipped")


def rebuild_ledger_from_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Recreate the ledger of a lite dataset from the ids its data files hold."""
    ds = ProductDataset(spark, work_dir(spark, "rebuild") + "/dataset")
    write_dataset(first_lite_rows(spark, tables).checkpoint(), ds.path)
    ds.write_ledger(ds.dataset_ids(S.LITE_SCHEMA))
    return ds.ledger()


def write_dataset_query(spark: SparkSession, tables: str, append: bool = False,
                        codec: str = "snappy") -> DataFrame:
    """Write one lite load as Parquet with the chosen codec and read it back."""
    path = work_dir(spark, "write-dataset") + "/dataset"
    write_dataset(first_lite_rows(spark, tables).checkpoint(), path, append=append, codec=codec)
    return read_dataset(spark, path, S.LITE_SCHEMA)


def write_partitioned(spark: SparkSession, tables: str,
                      columns: Sequence[str] = ("category_parent_id", "shard")) -> DataFrame:
    """Write one lite load in Hive folders by the given columns and read it back."""
    bad = [c for c in columns if c not in S.LITE_COLUMNS]
    if bad:
        raise ValueError(f"partition columns not in the lite schema: {', '.join(bad)}")
    path = work_dir(spark, "write-partitioned") + "/dataset"
    write_dataset(first_lite_rows(spark, tables).checkpoint(), path, partition_by=columns)
    return read_dataset(spark, path, S.LITE_SCHEMA)


# ---------------------------------------------------------------- streaming load

def ingest_stream(spark: SparkSession, tables: str, dataset: ProductDataset, checkpoint: str,
                  stop_run: int | None = None, stop_before: str = "ledger", **source_options: str) -> None:
    """Run the streaming load until the staged lines available now are loaded.

    Micro-batches only land their lines, each in a folder of its own that a replay replaces, with a
    folder for every ``batch`` in it, so that a run reads only its own lines.
    Then every ``batch`` value with lines that no finished run has read is loaded as one run,
    in ascending order, however many files and micro-batches its lines came in.  Lines that
    land after their run was loaded form a further run of that ``batch`` at the next start.
    """
    configure(spark)
    seed = ledger_ids(read_table(spark, tables, "loaded_ids")).checkpoint()
    landed = f"{dataset.state}/landed"

    def land(micro: DataFrame, epoch: int) -> None:
        micro.write.partitionBy("batch").mode("overwrite").parquet(f"{landed}/epoch={epoch}")

    query = (read_stream_table(spark, tables, "staged_records", **source_options)
             .writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not storage.has_data(spark, landed):
        return
    lines = spark.read.schema(T.StructType(
        [*SCHEMAS["staged_records"].fields, T.StructField("epoch", T.LongType())])).parquet(landed)
    loaded: dict[int, int] = {}
    for run in done_runs(dataset):
        batch, epoch = map(int, run.removeprefix("batch-").split("-to-"))
        loaded[batch] = max(epoch, loaded.get(batch, -1))
    for batch, last in sorted(map(tuple, lines.groupBy("batch").agg(F.max("epoch")).collect())):
        if last > loaded.get(batch, -1):
            own = lines.filter((F.col("batch") == batch) & (F.col("epoch") > loaded.get(batch, -1)))
            ingest_run(own.drop("epoch"), dataset, f"batch-{batch}-to-{last}", append=True,
                       keep_batch=True, batch=batch, seed_ledger=seed,
                       stop_before=stop_before if batch == stop_run else None)


def stream_ingest_products(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming load of all staged runs; returns the final dataset with each row's run."""
    base = work_dir(spark, "stream-ingest")
    ds = ProductDataset(spark, base + "/dataset")
    ingest_stream(spark, tables, ds, base + "/checkpoint")
    return read_dataset(spark, ds.path, LITE_WITH_BATCH)


def resume_load_after_crash(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming load stopped after run 2's data write, then restarted; final dataset."""
    base = work_dir(spark, "resume")
    ds = ProductDataset(spark, base + "/dataset")
    try:
        ingest_stream(spark, tables, ds, base + "/checkpoint", stop_run=2)
    except InterruptedRun:
        pass  # what a crash leaves behind
    ingest_stream(spark, tables, ds, base + "/checkpoint")
    return read_dataset(spark, ds.path, LITE_WITH_BATCH)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEDGER_IDS_SQL = "SELECT DISTINCT id FROM loaded_ids WHERE id IS NOT NULL"

LEDGER_AUDIT_SQL = """
WITH listed AS (SELECT DISTINCT id FROM loaded_ids WHERE id IS NOT NULL),
     stored AS (SELECT id::VARCHAR AS id, min(load_id) AS load_id FROM loaded_products GROUP BY 1),
     finished AS (SELECT DISTINCT load_id FROM loaded_products WHERE id::VARCHAR IN (FROM listed))
SELECT id, 'ledger' AS missing_from, load_id, load_id NOT IN (FROM finished) AS interrupted
FROM stored WHERE id NOT IN (FROM listed)
UNION ALL
SELECT id, 'dataset', NULL, false FROM listed WHERE id NOT IN (SELECT id FROM stored)
"""

_WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '^{_WS}+', ''), '{_WS}+$', '')"


def _int_sql(field: str, t: str = "t") -> str:
    j = f"json_extract({t}, '$.{field}')"
    s = _trim_sql(f"json_extract_string({t}, '$.{field}')")
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({j}::VARCHAR AS BIGINT) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({s} AS BIGINT) END")


def _text_sql(field: str, t: str = "t") -> str:
    j = f"json_extract({t}, '$.{field}')"
    return (f"CASE WHEN json_type({j}) = 'VARCHAR' THEN json_extract_string({t}, '$.{field}') "
            f"WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') THEN {j}::VARCHAR END")


def _double_sql(field: str) -> str:
    j = f"json_extract(t, '$.{field}')"
    s = _trim_sql(f"json_extract_string(t, '$.{field}')")
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({j}::VARCHAR AS DOUBLE) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, "
            rf"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END")


VALID_ROWS_SQL = f"""
WITH l AS (SELECT line_seq, batch, {_trim_sql('line')} AS t FROM staged_records),
o AS (SELECT line_seq, batch, t FROM l
      WHERE t <> '' AND json_valid(t)
        AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT'),
typed AS (
  SELECT line_seq, batch,
         {_int_sql('id')} AS id, {_text_sql('name')} AS name, {_text_sql('brand')} AS brand,
         {_text_sql('supplier')} AS supplier, {_text_sql('description')} AS description,
         {_int_sql('price')} AS price, {_int_sql('sale_price')} AS sale_price,
         {_double_sql('rating')} AS rating, {_int_sql('feedbacks')} AS feedbacks,
         {_int_sql('category_id')} AS category_id,
         {_int_sql('category_parent_id')} AS category_parent_id,
         {_int_sql('root')} AS root, {_int_sql('kind_id')} AS kind_id
  FROM o)
SELECT * FROM typed
WHERE coalesce(id, 0) <> 0 AND coalesce(price, 0) <> 0
  AND length(coalesce(name, '')) >= 3 AND name IS NOT NULL
  AND description IS NOT NULL AND length(description) >= 10
"""

FIRST_LITE_LOAD_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
s AS (SELECT *, CAST((row_number() OVER (ORDER BY line_seq) - 1) % 10 AS INTEGER) AS shard FROM v),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_seq DESC) AS r FROM s)
SELECT id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
       category_id, category_parent_id, shard
FROM k WHERE r = 1
"""

SHARD_BALANCE_SQL = f"""
SELECT shard, count(*) AS rows FROM ({FIRST_LITE_LOAD_SQL}) GROUP BY shard
"""

ASSIGN_SHARDS_SQL = f"""
SELECT line_seq, batch, id,
       CAST((row_number() OVER (PARTITION BY batch ORDER BY line_seq) - 1) % 10 AS INTEGER) AS shard
FROM ({VALID_ROWS_SQL})
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT batch, id, max(line_seq) AS line_seq FROM ({VALID_ROWS_SQL}) GROUP BY batch, id
"""

FILTER_UNSEEN_SQL = f"""
SELECT d.batch, d.id, d.line_seq FROM ({DEDUP_KEEP_LAST_SQL}) d
WHERE CAST(d.id AS VARCHAR) NOT IN (SELECT id FROM loaded_ids WHERE id IS NOT NULL)
"""

STAGED_OUTCOMES_SQL = f"""
WITH l AS (SELECT line_seq, batch, file_name, line, {_trim_sql('line')} AS t FROM staged_records),
c AS (SELECT *, json_valid(t) AS ok,
             json_type(CASE WHEN t <> '' AND json_valid(t) THEN t END) AS jt FROM l),
cj AS (SELECT *, CASE WHEN jt = 'OBJECT' THEN t END AS tj FROM c),
typed AS (
  SELECT line_seq, batch, file_name, line, t, ok, jt,
         {_int_sql('id', 'tj')} AS id, {_text_sql('name', 'tj')} AS name,
         {_text_sql('description', 'tj')} AS description, {_int_sql('price', 'tj')} AS price
  FROM cj)
SELECT line_seq, batch, file_name, line,
       CASE WHEN t = '' THEN 'blank' WHEN NOT ok THEN 'bad_json' WHEN jt <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(id, 0) = 0 THEN 'bad_id' WHEN coalesce(price, 0) = 0 THEN 'bad_price'
            WHEN name IS NULL OR length(name) < 3 THEN 'short_name'
            WHEN description IS NULL OR length(description) < 10 THEN 'short_description'
            ELSE 'valid' END AS outcome
FROM typed
"""

REJECTS_BY_REASON_SQL = f"""
SELECT batch, outcome, count(*) AS lines FROM ({STAGED_OUTCOMES_SQL}) GROUP BY batch, outcome
"""

JSONL_REJECTS_SQL = f"""
SELECT line_seq, file_name, line, outcome AS reason FROM ({STAGED_OUTCOMES_SQL})
WHERE outcome IN ('bad_json', 'not_object')
"""

PROJECT_LITE_SQL = f"""
SELECT line_seq, id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
       category_id, category_parent_id,
       CAST((row_number() OVER (PARTITION BY batch ORDER BY line_seq) - 1) % 10 AS INTEGER) AS shard
FROM ({VALID_ROWS_SQL})
"""

# Rows each run appends: the last valid row per id of its batch (shard by position in the
# batch), when the id is neither in the starting ledger nor in an earlier batch.
RUN_APPENDS_SQL = f"""
WITH s AS (SELECT * FROM ({PROJECT_LITE_SQL}) p JOIN (SELECT line_seq, batch FROM ({VALID_ROWS_SQL})) b
           USING (line_seq)),
k AS (SELECT *, row_number() OVER (PARTITION BY batch, id ORDER BY line_seq DESC) AS r FROM s),
d AS (SELECT * FROM k WHERE r = 1),
f AS (SELECT *, min(batch) OVER (PARTITION BY id) AS first_batch FROM d)
SELECT id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
       category_id, category_parent_id, shard, batch
FROM f
WHERE batch = first_batch
  AND CAST(id AS VARCHAR) NOT IN (SELECT id FROM loaded_ids WHERE id IS NOT NULL)
"""

LEDGER_AFTER_RUNS_SQL = f"""
SELECT DISTINCT id FROM (
  SELECT id FROM loaded_ids WHERE id IS NOT NULL
  UNION ALL SELECT CAST(id AS VARCHAR) FROM ({RUN_APPENDS_SQL}))
"""

INGEST_REPORT_SQL = f"""
WITH o AS ({STAGED_OUTCOMES_SQL}),
c AS (SELECT batch, count(*) FILTER (WHERE outcome <> 'blank') AS lines,
             count(*) FILTER (WHERE outcome NOT IN ('blank', 'valid')) AS rejected,
             count(*) FILTER (WHERE outcome = 'valid') AS valid
      FROM o GROUP BY batch),
a AS (SELECT batch, count(*) AS appended FROM ({RUN_APPENDS_SQL}) GROUP BY batch)
SELECT c.batch, lines, rejected, valid, coalesce(appended, 0) AS appended,
       valid - coalesce(appended, 0) AS skipped
FROM c LEFT JOIN a USING (batch)
"""

def _unknown_categories_sql() -> str:
    from vitrine.plans.discovery import CATEGORIES_SQL

    return f"""
WITH v AS ({VALID_ROWS_SQL})
SELECT category_id, count(*) AS records, count(DISTINCT id) AS products FROM v
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM ({CATEGORIES_SQL}))
GROUP BY category_id
"""


UNKNOWN_CATEGORIES_SQL = _unknown_categories_sql()


def _batch_load_sql(batch: int) -> str:
    return f"""
WITH v AS (SELECT * FROM ({VALID_ROWS_SQL}) WHERE batch = {batch}),
s AS (SELECT *, CAST((row_number() OVER (ORDER BY line_seq) - 1) % 10 AS INTEGER) AS shard FROM v),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_seq DESC) AS r FROM s)
SELECT id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
       category_id, category_parent_id, shard
FROM k WHERE r = 1
"""


OVERWRITE_LOAD_SQL = _batch_load_sql(1)

APPEND_LOAD_SQL = f"""
SELECT * FROM ({_batch_load_sql(2)})
WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM loaded_ids WHERE id IS NOT NULL)
"""

REBUILT_LEDGER_SQL = f"SELECT DISTINCT CAST(id AS VARCHAR) AS id FROM ({FIRST_LITE_LOAD_SQL})"


def _clean_sql(expr: str) -> str:
    collapsed = f"regexp_replace(regexp_replace({expr}, '<[^>]*>', '', 'g'), '{_WS}+', ' ', 'g')"
    return f"nullif({_trim_sql(collapsed)}, '')"


def _normalized_sql() -> str:
    from vitrine.plans.discovery import CATEGORIES_SQL

    return f"""
WITH f AS ({FIRST_LITE_LOAD_SQL}),
c AS (SELECT id, arg_min(name, pos) AS category FROM ({CATEGORIES_SQL}) GROUP BY id),
n AS (SELECT f.id, {_clean_sql('f.name')} AS title, {_clean_sql('f.description')} AS description,
             {_clean_sql('f.brand')} AS brand, {_trim_sql('c.category')} AS category,
             CAST(f.price AS DOUBLE) AS price, f.rating, f.feedbacks
      FROM f LEFT JOIN c ON c.id = f.category_id)
SELECT * FROM n WHERE title IS NOT NULL AND description IS NOT NULL
"""


NORMALIZED_PRODUCTS_SQL = _normalized_sql()

STALE_PRODUCTS_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY batch, id ORDER BY line_seq DESC) AS r FROM v),
d AS (SELECT batch, id, name, description, price, sale_price FROM k WHERE r = 1),
loaded AS (SELECT * FROM d WHERE CAST(id AS VARCHAR) NOT IN
             (SELECT id FROM loaded_ids WHERE id IS NOT NULL)),
first AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch) AS r FROM loaded),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC) AS r FROM d),
p AS (SELECT a.id, a.batch AS loaded_batch, b.batch AS latest_batch, a.price AS loaded_price,
             b.price AS latest_price,
             list_filter([CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
                          CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
                          CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
                          CASE WHEN a.sale_price IS DISTINCT FROM b.sale_price THEN 'sale_price' END],
                         lambda x: x IS NOT NULL) AS changed
      FROM first a JOIN latest b ON a.id = b.id AND a.r = 1 AND b.r = 1 AND b.batch > a.batch)
SELECT * FROM p WHERE len(changed) > 0
"""


def _extra_text_sql(key: str, t: str = "tj") -> str:
    j = f"json_extract({t}, '$.{key}')"
    return (f"CASE WHEN json_type({j}) = 'VARCHAR' THEN json_extract_string({t}, '$.{key}') "
            f"WHEN json_type({j}) IS NOT NULL AND json_type({j}) <> 'NULL' THEN {j}::VARCHAR END")


PROJECT_RAW_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
x AS (SELECT line_seq, {_trim_sql('line')} AS tj FROM staged_records)
SELECT v.line_seq, id, name, brand, supplier, description, price, sale_price, rating, feedbacks,
       category_id, category_parent_id, root, kind_id, {_extra_text_sql('promo_label')} AS promo_label,
       CAST((row_number() OVER (PARTITION BY batch ORDER BY v.line_seq) - 1) % 10 AS INTEGER) AS shard
FROM v JOIN x USING (line_seq)
"""

RAW_LOAD_SQL = f"""
WITH p AS (SELECT * FROM ({PROJECT_RAW_SQL}) WHERE line_seq IN
             (SELECT line_seq FROM staged_records WHERE batch = 1)),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_seq DESC) AS r FROM p)
SELECT id, name, brand, supplier, description, price, sale_price, rating, feedbacks, category_id,
       category_parent_id, root, kind_id, promo_label, shard
FROM k WHERE r = 1
"""
