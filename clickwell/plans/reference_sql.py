"""DuckDB statements that state what the app-log jobs return, used to test them.

``APP_EVENTS_CTE`` decodes the app-log topic the same way the jobs do: valid
JSON objects with a non-empty ``common.mid``, an integer ``ts`` and a start or
page object, one event per distinct message text.
"""

from clickwell.plans.cdc import CHANGES_CTE

APP_EVENTS_CTE = """
app_msgs as (
  select value from log_topic where topic = 'app_log' and value is not null group by value
),
app_json as (
  select value, value::json j from app_msgs where json_valid(value) and regexp_matches(value, '^\\s*\\{')
),
app_events as (
  select value, j,
         json_extract_string(j, '$.common.mid') mid, json_extract_string(j, '$.common.uid') uid,
         make_timestamp(json_extract(j, '$.ts')::bigint * 1000) ts,
         case when json_type(j, '$.page') = 'OBJECT' then 'page' else 'start' end kind,
         json_extract_string(j, '$.page.page_id') page_id, json_extract_string(j, '$.page.last_page_id') last_page_id,
         json_extract_string(j, '$.page.item') item, json_extract_string(j, '$.page.item_type') item_type,
         json_extract(j, '$.page.during_time')::bigint during_time,
         json_extract_string(j, '$.common.is_new') is_new, json_extract_string(j, '$.common.ar') ar,
         json_extract_string(j, '$.common.ch') ch, json_extract_string(j, '$.common.vc') vc,
         coalesce(json_type(j, '$.err') not in ('NULL'), false) has_err
  from app_json
  where json_type(j) = 'OBJECT' and json_type(j, '$.common.mid') = 'VARCHAR'
    and length(json_extract_string(j, '$.common.mid')) > 0
    and json_type(j, '$.ts') in ('BIGINT', 'UBIGINT')
    and (json_type(j, '$.page') = 'OBJECT' or json_type(j, '$.start') = 'OBJECT')
),
page_events as (select * from app_events where kind = 'page')
"""


def with_events(body: str) -> str:
    return "with " + APP_EVENTS_CTE + body


ODS_LOG_INGEST_SQL = with_events("""
select mid, uid, ts, kind, case when kind = 'page' then page_id end page_id,
       case when kind = 'page' then last_page_id end last_page_id, case when kind = 'page' then item end item,
       case when kind = 'page' then item_type end item_type, during_time, is_new, ar, ch, vc, has_err,
       cast(ts as date) "day"
from app_events
""")

PAGE_VIEWS_SQL = with_events("select count(*) pv from page_events")

UNIQUE_VISITORS_SQL = with_events("select count(distinct mid) uv from page_events")

CHANNEL_BEHAVIOR_SQL = with_events("""
select ch, json_extract_string(a, '$.action_id') action_id, count(*) actions
from page_events, unnest(json_extract(j, '$.actions[*]')) t(a)
group by 1, 2
""")

SKEWED_DEVICE_COUNTS_SQL = with_events("""
select mid, cast(ts as date) "day", count(*) pv, coalesce(sum(during_time), 0)::bigint dur_sum
from page_events group by 1, 2
""")

RUNNING_DEVICE_TOTALS_SQL = with_events("""
select mid, count(*) pv, sum(during_time)::bigint dur_sum, max(during_time) dur_max, avg(during_time) dur_avg
from page_events group by mid
""")

RESUMABLE_PAGE_COUNTS_SQL = with_events("select page_id, count(*) pv, max(ts) last_ts from page_events group by page_id")

TOPIC_TO_TOPIC_FILTER_SQL = with_events("""
select mid key, value, ts event_ts from page_events where page_id = 'good_detail'
""")

ROUTE_LOG_BY_CONTENT_SQL = """
select distinct case when contains(value, '"err":') then 'error' else 'normal' end route, topic, kafka_partition,
       kafka_offset
from log_topic where value is not null
"""

DUPLICATE_MESSAGE_AUDIT_SQL = """
with r as (select topic, kafka_partition, kafka_offset, kafka_ts::timestamp kafka_ts, value,
                  row_number() over (partition by value order by kafka_ts, topic, kafka_partition, kafka_offset) copy_no,
                  first_value(kafka_offset) over (partition by value
                      order by kafka_ts, topic, kafka_partition, kafka_offset) first_offset
           from log_topic where value is not null and value <> '')
select topic, kafka_partition, kafka_offset, kafka_ts, cast(copy_no as int) copy_no, first_offset, value
from r where copy_no > 1
"""

KEYWORD_STATS_SQL = with_events("""
, kw as (
  select ts, unnest(regexp_split_to_array(lower(item), '[^\\p{L}\\p{Nd}]+')) keyword
  from page_events where item_type = 'keyword' and item is not null
)
select time_bucket(interval 10 second, ts) stt, time_bucket(interval 10 second, ts) + interval 10 second edt,
       keyword, count(*) ct, 'SEARCH' source
from kw where keyword <> '' group by 1, 2, 3
""")

DAILY_UNIQUE_VISIT_COUNT_SQL = with_events("""
select mid, cast(ts as date) "day", min(ts) ts from page_events where last_page_id is null group by 1, 2
""")

DEVICE_RETENTION_SQL = with_events("""
, d as (select distinct mid, cast(ts as date) "day" from app_events),
c as (select mid, min("day") cohort_day from d group by mid),
s as (select cohort_day, count(*) devices from c group by cohort_day)
select cohort_day, cast("day" - cohort_day as int) day_offset, any_value(devices) devices, count(*) active,
       count(*) / any_value(devices)::double rate
from d join c using (mid) join s using (cohort_day) group by cohort_day, "day"
""")

PURCHASE_FUNNEL_SQL = with_events(", " + CHANGES_CTE.strip() + """
, i as (select table_name, try_cast(json_extract_string(after_j, '$.id') as bigint) id,
               try_cast(json_extract_string(after_j, '$.user_id') as bigint) u,
               try_cast(json_extract_string(after_j, '$.order_id') as bigint) o,
               cast(try_strptime(json_extract_string(after_j, '$.create_time'), '%Y-%m-%d %H:%M:%S') as date) d
        from ch where op = 'insert'),
v as (select distinct cast(ts as date) d, try_cast(uid as bigint) u from page_events
      where page_id = 'good_detail' and try_cast(uid as bigint) is not null),
s as (select v.d, v.u,
             exists (from i where i.table_name = 'cart_info' and i.u = v.u and i.d = v.d) carted,
             exists (from i where i.table_name = 'order_info' and i.u = v.u and i.d = v.d) ordered,
             exists (from i join i p on p.o = i.id and p.table_name = 'payment_info'
                     where i.table_name = 'order_info' and i.u = v.u and i.d = v.d) paid from v)
select d "day", count(*) viewed, count_if(carted)::bigint carted, count_if(ordered)::bigint ordered, count_if(paid)::bigint paid,
       count_if(paid) / count(*)::double pay_rate from s group by d
""")
