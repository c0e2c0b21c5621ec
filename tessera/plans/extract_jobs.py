"""Jobs over the delivered extract files (`extract_lines`) and the published warehouse.

Landing and validation are lazy views over the lines; the merges, the
fact append and the incremental load run the set-based batch sequence of
`tessera.plans.incremental`. The warehouse after all deliveries is kept per
Spark application and input folder, so the queries that read it share one
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import bad_purchase_text, bad_ship_text
from tessera.operators import calendar as cal
from tessera.operators import reports
from tessera.operators.dimensions import CUSTOMER, EMPLOYEE, LOCATION, PRODUCT, Dimension, LoadConflict
from tessera.operators.merge import BATCH, first_conflict_batch, keyed_new_members, next_key, unseen_members
from tessera.plans import incremental as inc
from tessera.plans.warehouse import PUBLISHED_NAMES, SCHEMAS, published_paths, read_published, read_store
from tessera.session import work_root
from tessera.sources.store import TableStore
from tessera.sources.tables import content_stamp, read_extract_lines, table_path

# ----- landing and validation ---------------------------------------------


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered line, parsed and judged (see `incremental.classify_lines`)."""
    return inc.classify_lines(read_extract_lines(spark, source_dir))


def _valid_with_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_extract_lines(spark, source_dir)
    classified = inc.classify_lines(lines).checkpoint(eager=True)
    return inc.with_batches(inc.silver_rows(classified), inc.deliveries(lines))


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every delivery: staging rows and quarantine rows written together.

    Returns the staging rows read back from the new publication.
    """
    store = TableStore(spark, work_root(spark, "bronze"))
    classified = _classified(spark, source_dir)
    path = store.write_segment(inc.LANDING, classified)
    stored = spark.read.schema(inc.LANDING_SCHEMA).parquet(path)
    staging = store.write_segment("staging", inc.landed_rows(stored))
    quarantine = store.write_segment(
        "quarantine", stored.filter(F.col("bronze_reason").isNotNull()).select(
            "source_file", "received_at", "source_line", "line",
            F.col("bronze_reason").alias("reason"),
        )
    )
    pub = store.publish(replace={"staging": [staging], "quarantine": [quarantine]})
    return store.read("staging", inc.LANDED_SCHEMA, pub)


def extract_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid landed rows with typed dates, written as the extract's Silver.

    The quarantine written beside it holds every rejected line with its
    first failing reason.
    """
    store = TableStore(spark, work_root(spark, "extract-silver"))
    path = store.write_segment(inc.LANDING, _classified(spark, source_dir))
    stored = spark.read.schema(inc.LANDING_SCHEMA).parquet(path)
    silver = store.write_segment("extract_silver", inc.silver_rows(stored))
    quarantine = store.write_segment("quarantine", inc.quarantine_rows(stored))
    pub = store.publish(replace={"extract_silver": [silver], "quarantine": [quarantine]})
    schema = spark.read.parquet(silver).schema
    return store.read("extract_silver", schema, pub)


def extract_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines per delivery and first failing reason."""
    q = inc.quarantine_rows(_classified(spark, source_dir))
    return q.groupBy(
        F.col("source_file").alias("file_name"), "received_at", "reason"
    ).agg(F.count(F.lit(1)).alias("lines"))


def find_bad_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed date texts that would not read as a day, with their counts."""
    landed = inc.landed_rows(_classified(spark, source_dir))
    pairs = landed.select(
        F.explode(
            F.array(
                F.when(bad_purchase_text(F.col("purchase_date")), F.struct(
                    F.lit("purchase_date").alias("column_name"), F.col("purchase_date").alias("value"))),
                F.when(bad_ship_text(F.col("ship_date")), F.struct(
                    F.lit("ship_date").alias("column_name"), F.col("ship_date").alias("value"))),
            )
        ).alias("bad")
    ).filter(F.col("bad").isNotNull())
    return pairs.groupBy("bad.column_name", "bad.value").agg(F.count(F.lit(1)).alias("row_count"))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files delivered more than once, and whether every delivery is identical.

    Identical means the same number of lines and the same text at every
    line number. Lines are compared by grouping on their exact text, and
    reduced to one row per file before they meet the deliveries.
    """
    lines = read_extract_lines(spark, source_dir)
    per_delivery = lines.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = (
        per_delivery.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.min("n_lines") == F.max("n_lines")).alias("same_length"),
        )
        .filter("deliveries > 1")
    )
    repeated = lines.join(per_file.select("file_name"), "file_name", "left_semi")
    copies = (
        repeated.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("file_name").agg(F.min("copies").alias("fewest"), F.max("copies").alias("most"))
    )
    everywhere = (F.col("fewest") == F.col("deliveries")) & (F.col("most") == F.col("deliveries"))
    return per_file.join(copies, "file_name").select(
        "file_name",
        F.col("deliveries").cast("long"),
        "first_received",
        "last_received",
        (F.col("same_length") & everywhere).alias("identical"),
    )


def merge_ignored_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming customer details that differ from the published member.

    The insert-only merge keeps the published member, so these changes are
    discarded; the list is for review. Compared exactly, NULLs equal.
    """
    valid = inc.silver_rows(_classified(spark, source_dir))
    contacts = valid.select("customer_contact_number").distinct()
    published = read_published(spark, source_dir).customer.join(
        contacts, "customer_contact_number", "left_semi"
    )
    known = (
        published.groupBy("customer_contact_number")
        .agg(F.min_by(F.struct("customer_name", "customer_surname", "customer_email_address"),
                      F.col("customer_id")).alias("k"))
        .select(
            "customer_contact_number",
            F.col("k.customer_name").alias("known_name"),
            F.col("k.customer_surname").alias("known_surname"),
            F.col("k.customer_email_address").alias("known_email"),
        )
    )
    incoming = valid.groupBy(
        "customer_contact_number",
        F.col("customer_name").alias("new_name"),
        F.col("customer_surname").alias("new_surname"),
        F.col("customer_email_address").alias("new_email"),
    ).agg(F.count(F.lit(1)).alias("row_count"))
    joined = incoming.join(known, "customer_contact_number", "inner")
    same = (
        F.col("known_name").eqNullSafe(F.col("new_name"))
        & F.col("known_surname").eqNullSafe(F.col("new_surname"))
        & F.col("known_email").eqNullSafe(F.col("new_email"))
    )
    return joined.filter(~same).select(
        "customer_contact_number", "known_name", "known_surname", "known_email",
        "new_name", "new_surname", "new_email", F.col("row_count").cast("long"),
    )


# ----- merges over all deliveries --------------------------------------------


def _merged(dim: Dimension, spark: SparkSession, source_dir: str) -> DataFrame:
    published = read_published(spark, source_dir).table(dim.entity).select(*dim.columns)
    valid = _valid_with_batches(spark, source_dir)
    unseen = unseen_members(dim, published, valid)
    conflict = first_conflict_batch(dim, unseen)
    if conflict is not None:
        raise LoadConflict(f"delivery batch {conflict} brings two identities for one new contact number")
    new = keyed_new_members(dim, unseen, next_key(published, dim.key)).drop(BATCH)
    return published.unionByName(new)


def merge_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged(LOCATION, spark, source_dir)


def merge_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged(CUSTOMER, spark, source_dir)


def merge_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged(PRODUCT, spark, source_dir)


def merge_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged(EMPLOYEE, spark, source_dir)


def merge_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    calendar = read_published(spark, source_dir).calendar
    return cal.merge_dim_date(calendar, _valid_with_batches(spark, source_dir))


# ----- the incremental load ---------------------------------------------------

_LOADED: dict[tuple, str] = {}


def loaded_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The published warehouse after every delivery, loaded once per input."""
    paths = [table_path(source_dir, name) for name in ("extract_lines", *PUBLISHED_NAMES.values())]
    stamp = (spark.sparkContext.applicationId, *((path, content_stamp(spark, path)) for path in paths))
    root = _LOADED.get(stamp)
    if root is None:
        root = work_root(spark, "incremental")
        store = TableStore(spark, root)
        inc.ensure_published(store, published_paths(source_dir))
        inc.load_deliveries(store, read_extract_lines(spark, source_dir))
        _LOADED[stamp] = root
    return TableStore(spark, root)


def gold_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivery to the published warehouse; final table counts."""
    store = TableStore(spark, work_root(spark, "incremental"))
    inc.ensure_published(store, published_paths(source_dir))
    pub = inc.load_deliveries(store, read_extract_lines(spark, source_dir))
    return inc.warehouse_counts(store, PUBLISHED_NAMES, pub)


def fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    store = loaded_store(spark, source_dir)
    return store.read(PUBLISHED_NAMES["fact"], SCHEMAS["fact"])


def incremental_revenue_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_store(loaded_store(spark, source_dir), PUBLISHED_NAMES)
    return reports.revenue_by_continent(wh.fact, wh.location)


def extract_load_resume(spark: SparkSession, source_dir: str, chunk: int | None = None) -> DataFrame:
    """The resumable incremental load; returns its load record.

    Each publication holds its deliveries' new members, sales and record
    rows (`chunk` deliveries at most, all pending ones by default), so a
    stop at any point leaves a warehouse that a rerun of this job completes
    exactly: recorded deliveries are skipped, an unrecorded one is redone
    from the start.
    """
    store = TableStore(spark, work_root(spark, "resume"))
    inc.ensure_published(store, published_paths(source_dir))
    pub = inc.load_deliveries(store, read_extract_lines(spark, source_dir), chunk=chunk)
    return store.read(inc.LOAD_RECORD, inc.RECORD_SCHEMA, pub)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every email a customer had, in order, for customers whose email changed.

    The published email comes first, then those of valid delivered rows as
    they arrived. Numbers with one email throughout, such as the walk-in
    customer's, leave before the rows of a number are put in order.
    """
    number, email = "customer_contact_number", "customer_email_address"
    known = read_published(spark, source_dir).customer.groupBy(number).agg(
        F.min(F.struct("customer_id", F.col(email))).getField(email).alias(email)
    )
    none = F.lit(None)
    seen = known.select(
        number, email, none.cast("timestamp_ntz").alias("received_at"), none.cast("string").alias("source_file"), none.cast("int").alias("source_line")
    ).unionByName(inc.silver_rows(_classified(spark, source_dir)).select(number, email, "received_at", "source_file", "source_line"))
    changed = (
        seen.groupBy(number)
        .agg(F.min(email).alias("low"), F.max(email).alias("high"), F.count(email).alias("given"), F.count(F.lit(1)).alias("rows"))
        .filter((F.col("low") != F.col("high")) | ((F.col("given") > 0) & (F.col("given") < F.col("rows"))))
        .select(number)
    )
    arrival = Window.partitionBy(number).orderBy(
        F.col("received_at").asc_nulls_first(), F.col("source_file").asc_nulls_first(), F.col("source_line").asc_nulls_first()
    )
    by_version = Window.partitionBy(number).orderBy("version")
    whole = by_version.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        seen.join(changed, number, "left_semi")
        .withColumn("place", F.row_number().over(arrival))
        .withColumn("before", F.lag(email).over(arrival))
        .filter((F.col("place") == 1) | ~F.col(email).eqNullSafe(F.col("before")))
        .withColumn("version", F.row_number().over(Window.partitionBy(number).orderBy("place")).cast("int"))
        .select(
            number, "version", email, F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_version).alias("valid_to"),
            F.first(email).over(whole).alias("first_email"), F.last(email).over(whole).alias("last_email"),
        )
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late each delivery's valid sales arrive after their purchase day.

    Per delivery: valid rows, rows arriving more than 7 and more than 30
    days after purchase (the lag is the arrival day minus the purchase
    day), and the largest lag. This is what the daily revenue stream's
    seven-day lateness bound has to be judged against.
    """
    valid = inc.silver_rows(_classified(spark, source_dir))
    lag = F.datediff(F.to_date("received_at"), F.col("purchase_date"))
    return valid.groupBy(F.col("source_file").alias("file_name"), "received_at").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(lag > 7).alias("later_than_7_days"),
        F.count_if(lag > 30).alias("later_than_30_days"),
        F.max(lag).alias("max_lag_days"),
    )
