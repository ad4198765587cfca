"""Database-change jobs: normalised change records, rule- and list-based routing,
current dimension and order tables, versioned cells and order-level views.

Current-state tables are grouped ``max_by`` over commit order (partition, then
offset), an aggregate with map-side partial results: no per-key window and no
sort of a key's whole history in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.operators.ordering import with_running_sums
from clickwell.session import materialize, scratch_path
from clickwell.sources import cdc, keyed
from clickwell.sources.tables import read_table
from clickwell.streaming import jobs

USER_COLUMNS = ["login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender",
                "create_time", "operate_time"]
FACT_TABLES = ("order_info", "order_detail")
DIM_TABLES = ("user_info", "base_province")
OP_SUFFIX = {"insert": "I", "update": "U", "delete": "D"}
MONEY = "decimal(16,2)"
MESSAGE = ["topic", "kafka_partition", "kafka_offset"]


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.normalize_changes(read_table(spark, data_dir, "db_topic"))


def cdc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised change record per distinct message position."""
    return changes(spark, data_dir).select(*cdc.CHANGE_COLUMNS)


def current_rows(ch: DataFrame, table: str) -> DataFrame:
    """The current image of every row of ``table``: last change per id wins, deletes remove."""
    rows = cdc.row_image(ch.where(F.col("table_name") == table)).where(F.col("row_id").isNotNull())
    last = cdc.latest_per_key(rows.select("row_id", "op", "image", "kafka_offset", "kafka_partition", "topic"))
    return last.where(F.col("op") != "delete")


def stored_rows(spark: SparkSession, data_dir: str, table: str, root: str | None) -> DataFrame:
    """The current rows of ``table``, kept below ``root`` by a stream that goes on where it last stopped."""
    root = root or scratch_path(spark, "current_rows", fresh=True)
    messages = jobs.stream_table(spark, data_dir, "db_topic")
    jobs.run_to_end(jobs.start_current_rows(messages, table, f"{root}/{table}", f"{root}/_checkpoint", cdc.normalize_changes))
    return keyed.read_current(spark, f"{root}/{table}").where("op != 'delete'")


def users_of(ch: DataFrame) -> DataFrame:
    return user_columns(current_rows(ch, "user_info"))


def user_columns(cur: DataFrame) -> DataFrame:
    return cur.select(F.col("row_id").alias("id"), *[F.col("image").getItem(c).alias(c) for c in USER_COLUMNS])


def user_dimension_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored user dimension after all changes so far: one row per user. Run again with the same ``root``, it takes in new ones."""
    return user_columns(stored_rows(spark, data_dir, "user_info", root))


def versioned_user_cells(spark: SparkSession, data_dir: str, max_versions: int = 5) -> DataFrame:
    """Newest ``max_versions`` unmasked versions of each user cell.

    Inserts and updates write one version per column of the after-image; a delete
    is a tombstone masking every earlier version of that user.
    """
    ch = cdc.row_image(changes(spark, data_dir).where(F.col("table_name") == "user_info")).where(
        F.col("row_id").isNotNull())
    tomb = ch.where(F.col("op") == "delete").groupBy("row_id").agg(F.max("kafka_offset").alias("masked_to"))
    puts = ch.where(F.col("op") != "delete").select("row_id", "kafka_offset", F.explode("after").alias("column_name",
                                                                                                      "value"))
    live = puts.join(tomb, "row_id", "left").where(
        F.col("masked_to").isNull() | (F.col("kafka_offset") > F.col("masked_to")))
    w = Window.partitionBy("row_id", "column_name").orderBy(F.desc("kafka_offset"))
    ranked = live.withColumn("version_rank", F.row_number().over(w).cast("int")).where(
        F.col("version_rank") <= max_versions)
    return ranked.select(F.col("row_id").alias("id"), "column_name", "version_rank", "kafka_offset", "value")


def orders_of(ch: DataFrame) -> DataFrame:
    """The current order table with creation date and hour."""
    return order_columns(current_rows(ch, "order_info"))


def order_columns(cur: DataFrame) -> DataFrame:
    img = F.col("image")
    created = cdc.text_time(img.getItem("create_time"))
    return cur.select(
        F.col("row_id").alias("id"), img.getItem("user_id").try_cast("bigint").alias("user_id"),
        img.getItem("province_id").try_cast("bigint").alias("province_id"),
        img.getItem("order_status").alias("order_status"),
        img.getItem("total_amount").try_cast(MONEY).alias("total_amount"),
        created.alias("create_time"), F.to_date(created).alias("create_date"),
        F.hour(created).cast("int").alias("create_hour"))


def gmv_order_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored orders after all changes so far. Run again with the same ``root``, it takes in new changes."""
    return order_columns(stored_rows(spark, data_dir, "order_info", root))


def order_key_range_scan(spark: SparkSession, data_dir: str, start: int | None = None,
                         stop: int | None = None) -> DataFrame:
    """Orders with ``start <= id < stop``; defaults: the smallest id and 1000 more.

    The range predicate is on the grouping key, so Catalyst applies it before the
    per-order aggregation.
    """
    orders = orders_of(changes(spark, data_dir))
    if start is None:
        first = orders.agg(F.min("id")).first()[0]
        start = int(first) if first is not None else 0
    if stop is None:
        stop = start + 1000
    return orders.where((F.col("id") >= F.lit(start)) & (F.col("id") < F.lit(stop)))


def order_payment_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id: whether the order exists, and its payment and refund ids (either may be empty)."""
    ch = changes(spark, data_dir)
    orders = cdc.inserts_of(ch, "order_info").select(
        F.col("after").getItem("id").try_cast("bigint").alias("order_id"), F.lit(True).alias("o"),
        F.lit(None).cast("bigint").alias("p"), F.lit(None).cast("bigint").alias("r"))
    pays = cdc.inserts_of(ch, "payment_info").select(
        F.col("after").getItem("order_id").try_cast("bigint").alias("order_id"), F.lit(False).alias("o"),
        F.col("after").getItem("id").try_cast("bigint").alias("p"), F.lit(None).cast("bigint").alias("r"))
    refunds = cdc.inserts_of(ch, "order_refund_info").select(
        F.col("after").getItem("order_id").try_cast("bigint").alias("order_id"), F.lit(False).alias("o"),
        F.lit(None).cast("bigint").alias("p"), F.col("after").getItem("id").try_cast("bigint").alias("r"))
    allrows = orders.unionByName(pays).unionByName(refunds).where(F.col("order_id").isNotNull())
    return allrows.groupBy("order_id").agg(
        F.max("o").alias("has_order"), F.array_sort(F.collect_list("p")).alias("payment_ids"),
        F.array_sort(F.collect_list("r")).alias("refund_ids"))


def route_by_rules(ch: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule-driven routing of non-delete changes to fact and dimension targets.

    The rule table is small and fixed, so it is broadcast; the output image keeps
    only the rule's columns (a map filter, so column pruning reaches the images).
    """
    r = rules.dropDuplicates(["source_table", "operate_type"]).select(
        F.col("source_table").alias("table_name"), F.col("operate_type").alias("op"), "sink_type", "sink_table",
        F.split("sink_columns", ",").alias("cols"),
        F.when(F.col("sink_pk").isNull() | (F.col("sink_pk") == ""), F.lit("id")).otherwise(F.col("sink_pk")).alias(
            "sink_pk"))
    live = ch.where(F.col("op") != "delete")
    routed = live.join(F.broadcast(r), ["table_name", "op"])
    data = F.map_filter("after", lambda k, v: F.array_contains(F.col("cols"), k))
    out = routed.withColumn("data", data)
    return out.select("topic", "kafka_partition", "kafka_offset", "table_name", "op", "sink_type", "sink_table",
                      "sink_pk", F.try_element_at("data", F.col("sink_pk")).alias("pk_value"), "data")


def cdc_route_by_rules(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Changes sent to the targets that the rule table names, read back from there.

    Facts go to a folder for each target, dimensions also to one table of current rows by primary key.
    The rules are read anew for every batch. Run again with the same ``root``, it takes in new changes.
    """
    root = root or scratch_path(spark, "routed_by_rules", fresh=True)

    def route(batch: DataFrame) -> DataFrame:
        return route_by_rules(cdc.normalize_changes(batch), read_table(batch.sparkSession, data_dir, "table_rules"))

    jobs.run_to_end(jobs.start_routing(jobs.stream_table(spark, data_dir, "db_topic"), route, root, f"{root}/_checkpoint"))
    like = route_by_rules(changes(spark, data_dir), read_table(spark, data_dir, "table_rules"))  # only its columns are used
    stored = spark.read.schema(like.schema).parquet(f"{root}/facts").unionByName(spark.read.schema(like.schema).parquet(f"{root}/dimension_changes"))
    return stored.dropDuplicates(MESSAGE).select(*like.columns)  # a copy of a message may come in a later batch


def facts_by_lists(ch: DataFrame, facts: Sequence[str]) -> DataFrame:
    """Changes of fact tables with their ``DWD_<TABLE>_<I|U|D>`` targets."""
    suffix = F.col("op")
    for op, s in OP_SUFFIX.items():
        suffix = F.when(F.col("op") == op, F.lit(s)).otherwise(suffix)
    return ch.where(F.col("table_name").isin(*facts)).select(
        F.lit("fact").alias("kind"), F.concat(F.lit("DWD_"), F.upper("table_name"), F.lit("_"), suffix).alias("target"),
        "topic", "kafka_partition", "kafka_offset",
        F.when(F.col("op") == "delete", F.col("before")).otherwise(F.col("after")).alias("payload"))


def dimensions_by_lists(ch: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Changes of dimension tables with their ``DIM:<TABLE>:<id>`` keys."""
    target = F.concat(F.lit("DIM:"), F.upper("table_name"), F.lit(":"), F.col("image").getItem("id"))
    rows = cdc.row_image(ch.where(F.col("table_name").isin(*dims))).withColumn("target", target)
    return rows.where(F.col("target").isNotNull()).select("target", "op", F.col("after").alias("payload"), *MESSAGE)


def cdc_route_by_lists(spark: SparkSession, data_dir: str, lists: Callable[[], tuple[Sequence[str], Sequence[str]]] = lambda: (FACT_TABLES, DIM_TABLES),
                       root: str | None = None) -> DataFrame:
    """Changes sent on by two lists of tables, and read back: facts as they came, dimensions as current records.

    ``lists`` names the fact and the dimension tables and is asked again for every batch. Facts go to a folder for each
    table and operation. Run again with the same ``root``, it takes in new changes.
    """
    root = root or scratch_path(spark, "routed_by_lists", fresh=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        facts, dims = lists()
        ch = materialize(cdc.normalize_changes(batch).where(F.col("table_name").isin(*facts, *dims)))
        jobs.write_batch(facts_by_lists(ch, facts), f"{root}/facts", "target", batch_id)
        keyed.upsert(dimensions_by_lists(ch, dims), f"{root}/dimensions", ["target"], keyed.last_row(["target"], jobs.COMMIT_ORDER))

    jobs.run_to_end(jobs.per_batch(jobs.stream_table(spark, data_dir, "db_topic"), publish, f"{root}/_checkpoint"))
    like = facts_by_lists(changes(spark, data_dir), FACT_TABLES)  # only its columns are used
    facts = spark.read.schema(like.schema).parquet(f"{root}/facts").dropDuplicates(MESSAGE).select(*like.columns)
    dims = keyed.read_current(spark, f"{root}/dimensions").where("op != 'delete'").withColumn("kind", F.lit("dim"))
    return facts.unionByName(dims.select(*facts.columns))


def payments_of(ch: DataFrame) -> DataFrame:
    a = F.col("after")
    return cdc.inserts_of(ch, "payment_info").select(
        a.getItem("id").try_cast("bigint").alias("payment_id"), a.getItem("order_id").try_cast("bigint").alias("order_id"),
        a.getItem("user_id").try_cast("bigint").alias("user_id"), a.getItem("payment_type").alias("payment_type"),
        a.getItem("total_amount").try_cast(MONEY).alias("total_amount"),
        cdc.text_time(a.getItem("create_time")).alias("create_time"),
        cdc.text_time(a.getItem("callback_time")).alias("callback_time"))


def running_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payment total and count per user in payment-time order; equal times share a value."""
    pays = payments_of(changes(spark, data_dir)).select("user_id", "payment_id", "create_time", "total_amount")
    totals = with_running_sums(pays, "user_id", "create_time", {
        "running_amount": F.col("total_amount"), "running_count": F.lit(1).cast("bigint")})
    return totals.withColumn("running_amount", F.col("running_amount").cast(MONEY)).drop("total_amount")


def order_lines_of(ch: DataFrame) -> DataFrame:
    a = F.col("after")
    return cdc.inserts_of(ch, "order_detail").select(
        a.getItem("id").try_cast("bigint").alias("detail_id"), a.getItem("order_id").try_cast("bigint").alias("order_id"),
        a.getItem("sku_id").try_cast("bigint").alias("sku_id"), a.getItem("sku_name").alias("sku_name"),
        a.getItem("sku_num").try_cast("bigint").alias("sku_num"),
        a.getItem("order_price").try_cast(MONEY).alias("order_price"),
        a.getItem("split_total_amount").try_cast(MONEY).alias("split_total_amount"),
        a.getItem("split_activity_amount").try_cast(MONEY).alias("split_activity_amount"),
        a.getItem("split_coupon_amount").try_cast(MONEY).alias("split_coupon_amount"),
        cdc.text_time(a.getItem("create_time")).alias("line_time"), "kafka_offset", "kafka_partition")


def order_headers_of(ch: DataFrame) -> DataFrame:
    a = F.col("after")
    return cdc.inserts_of(ch, "order_info").select(
        a.getItem("id").try_cast("bigint").alias("order_id"), a.getItem("user_id").try_cast("bigint").alias("user_id"),
        a.getItem("province_id").try_cast("bigint").alias("province_id"),
        a.getItem("total_amount").try_cast(MONEY).alias("order_total"),
        cdc.text_time(a.getItem("create_time")).alias("create_time"), "kafka_offset", "kafka_partition")


# DuckDB statements stating what the change jobs return; used by the tests.
CHANGES_CTE = """
msgs as (select distinct topic, kafka_partition, kafka_offset, value from db_topic
         where value is not null and json_valid(value) and regexp_matches(value, '^\\s*\\{')),
ch as (
  select topic, kafka_partition, kafka_offset, json_extract_string(value, '$.table') table_name,
         case when json_extract_string(value, '$.type') in ('insert', 'bootstrap-insert') then 'insert'
              else json_extract_string(value, '$.type') end op,
         case when json_extract_string(value, '$.type') = 'delete' then null else value::json -> '$.data' end after_j,
         case when json_extract_string(value, '$.type') = 'delete' then value::json -> '$.data' end before_j
  from msgs where topic = 'db_maxwell'
    and json_extract_string(value, '$.type') in ('insert', 'bootstrap-insert', 'update', 'delete')
  union all
  select topic, kafka_partition, kafka_offset, json_extract_string(value, '$.tableName'),
         case when json_extract_string(value, '$.type') in ('insert', 'create') then 'insert'
              else json_extract_string(value, '$.type') end,
         value::json -> '$.after', value::json -> '$.before'
  from msgs where topic = 'db_cdc' and json_extract_string(value, '$.type') in ('insert', 'create', 'update', 'delete')
)
"""

USER_DIMENSION_UPSERT_SQL = "with " + CHANGES_CTE + """
, u as (select *, try_cast(json_extract_string(case when op = 'delete' then before_j else after_j end, '$.id') as bigint) id
        from ch where table_name = 'user_info'),
l as (select id, arg_max(op, (kafka_offset, kafka_partition, topic)) op,
             arg_max(after_j, (kafka_offset, kafka_partition, topic)) a from u where id is not null group by id)
select id, json_extract_string(a, '$.login_name') login_name, json_extract_string(a, '$.nick_name') nick_name,
       json_extract_string(a, '$.name') name, json_extract_string(a, '$.phone_num') phone_num,
       json_extract_string(a, '$.email') email, json_extract_string(a, '$.user_level') user_level,
       json_extract_string(a, '$.birthday') birthday, json_extract_string(a, '$.gender') gender,
       json_extract_string(a, '$.create_time') create_time, json_extract_string(a, '$.operate_time') operate_time
from l where op <> 'delete'
"""

GMV_ORDER_UPSERT_SQL = "with " + CHANGES_CTE + """
, u as (select *, try_cast(json_extract_string(case when op = 'delete' then before_j else after_j end, '$.id') as bigint) id
        from ch where table_name = 'order_info'),
l as (select id, arg_max(op, (kafka_offset, kafka_partition, topic)) op,
             arg_max(after_j, (kafka_offset, kafka_partition, topic)) a from u where id is not null group by id),
t as (select id, a, try_strptime(json_extract_string(a, '$.create_time'), '%Y-%m-%d %H:%M:%S') ct from l where op <> 'delete')
select id, try_cast(json_extract_string(a, '$.user_id') as bigint) user_id,
       try_cast(json_extract_string(a, '$.province_id') as bigint) province_id,
       json_extract_string(a, '$.order_status') order_status,
       try_cast(json_extract_string(a, '$.total_amount') as decimal(16,2)) total_amount,
       ct create_time, cast(ct as date) create_date, cast(hour(ct) as int) create_hour
from t
"""

ROUTE_BY_LISTS_SQL = "with " + CHANGES_CTE + """
, d as (select topic, kafka_partition, kafka_offset, op, after_j, 'DIM:' || upper(table_name) || ':'
               || json_extract_string(case when op = 'delete' then before_j else after_j end, '$.id') target
        from ch where table_name in ('user_info', 'base_province')),
l as (select * from d where target is not null
      qualify row_number() over (partition by target order by kafka_offset desc, kafka_partition desc, topic desc) = 1)
select 'fact' kind, 'DWD_' || upper(table_name) || '_' || upper(op[1]) target, topic, kafka_partition, kafka_offset
from ch where table_name in ('order_info', 'order_detail')
union all
select 'dim', target, topic, kafka_partition, kafka_offset from l where op <> 'delete'
"""

ORDER_PAYMENT_COGROUP_SQL = "with " + CHANGES_CTE + """
, i as (select table_name, try_cast(json_extract_string(after_j, '$.id') as bigint) id,
               try_cast(json_extract_string(after_j, '$.order_id') as bigint) order_id
        from ch where op = 'insert' and table_name in ('order_info', 'payment_info', 'order_refund_info')),
k as (select case when table_name = 'order_info' then id else order_id end oid, table_name, id from i)
select oid order_id, bool_or(table_name = 'order_info') has_order,
       coalesce(list_sort(list(id) filter (where table_name = 'payment_info')), []) payment_ids,
       coalesce(list_sort(list(id) filter (where table_name = 'order_refund_info')), []) refund_ids
from k where oid is not null group by oid
"""

RUNNING_USER_SPEND_SQL = "with " + CHANGES_CTE + """
, p as (select try_cast(json_extract_string(after_j, '$.user_id') as bigint) user_id,
               try_cast(json_extract_string(after_j, '$.id') as bigint) payment_id,
               try_strptime(json_extract_string(after_j, '$.create_time'), '%Y-%m-%d %H:%M:%S') create_time,
               try_cast(json_extract_string(after_j, '$.total_amount') as decimal(16,2)) amt
        from ch where op = 'insert' and table_name = 'payment_info')
select user_id, payment_id, create_time,
       cast(sum(amt) over (partition by user_id order by create_time range between unbounded preceding and current row)
            as decimal(16,2)) running_amount,
       count(*) over (partition by user_id order by create_time range between unbounded preceding and current row)
            running_count
from p
"""

VERSIONED_USER_CELLS_SQL = "with " + CHANGES_CTE + """
, u as (select *, try_cast(json_extract_string(case when op = 'delete' then before_j else after_j end, '$.id') as bigint) id
        from ch where table_name = 'user_info'),
tomb as (select id, max(kafka_offset) masked_to from u where op = 'delete' group by id),
cells as (select u.id, kafka_offset, unnest(json_keys(after_j)) column_name, after_j from u where op <> 'delete' and id is not null),
live as (select c.id, c.column_name, c.kafka_offset, json_extract_string(c.after_j, '$."' || c.column_name || '"') value
         from cells c left join tomb t on t.id = c.id where t.masked_to is null or c.kafka_offset > t.masked_to),
r as (select *, row_number() over (partition by id, column_name order by kafka_offset desc) version_rank from live)
select id, column_name, cast(version_rank as int) version_rank, kafka_offset, value from r where version_rank <= 5
"""
