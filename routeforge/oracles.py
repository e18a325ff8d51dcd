"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
feed tables registered as views under their own names. Tests compare the
Spark jobs with these statements."""

# Unicode white space as Python's str.isspace() sees it, for RE2 patterns.
_WS = r"[\p{Z}\t\n\x{0B}\f\r\x{1c}-\x{1f}\x{85}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


def _mode(file_col: str = "source_file") -> str:
    m = f"lower(regexp_extract(regexp_replace({file_col}, '\\.[^.]*$', ''), '^[^_]*_(.*)$', 1))"
    return f"(case when {m} = 'ptram' then 'peak_tram' else {m} end)"


NORMALIZE_OPERATORS = f"""
select operator_id,
       arg_min(n_en, ord) as operator_name_en,
       arg_min(n_tc, ord) as operator_name_tc,
       arg_min(n_sc, ord) as operator_name_sc
from (
  select distinct 'operator:' || upper({_strip('company_code')}) as operator_id,
         {_clean('company_namee')} as n_en, {_clean('company_namec')} as n_tc, {_clean('company_names')} as n_sc,
         source_file || chr(1) || lpad(cast(source_row as varchar), 20, '0') as ord
  from operator_records
) group by operator_id
"""

PICK_CANONICAL_NAMES = f"""
select {_mode()} as mode, {_strip('stop_id')} as stop_id,
       min({_clean('stop_namee')}) as name_en, min({_clean('stop_namec')}) as name_tc,
       min({_clean('stop_names')}) as name_sc
from route_stop_records group by 1, 2
"""

FIND_UNKNOWN_ROUTE_REFS = f"""
select distinct {_mode()} as mode, {_mode()} || ':' || {_strip('route_id')} as route_key
from route_stop_records
where {_mode()} || ':' || {_strip('route_id')} not in (
  select {_mode()} || ':' || {_strip('route_id')} from route_records)
"""

NORMALIZE_CALENDARS = """
with c as (
  select distinct * from calendar_records
), t as (
  select case when trim(service_id) similar to '[+-]?[0-9]+' then try_cast(trim(service_id) as bigint) end as service_id,
    case when trim(start_date) similar to '[+-]?[0-9]+' then try_cast(trim(start_date) as int) end as start_date,
    case when trim(end_date) similar to '[+-]?[0-9]+' then try_cast(trim(end_date) as int) end as end_date,
    case when trim(monday) similar to '[+-]?[0-9]+' then try_cast(trim(monday) as tinyint) end as monday,
    case when trim(tuesday) similar to '[+-]?[0-9]+' then try_cast(trim(tuesday) as tinyint) end as tuesday,
    case when trim(wednesday) similar to '[+-]?[0-9]+' then try_cast(trim(wednesday) as tinyint) end as wednesday,
    case when trim(thursday) similar to '[+-]?[0-9]+' then try_cast(trim(thursday) as tinyint) end as thursday,
    case when trim(friday) similar to '[+-]?[0-9]+' then try_cast(trim(friday) as tinyint) end as friday,
    case when trim(saturday) similar to '[+-]?[0-9]+' then try_cast(trim(saturday) as tinyint) end as saturday,
    case when trim(sunday) similar to '[+-]?[0-9]+' then try_cast(trim(sunday) as tinyint) end as sunday,
    source_row
  from c
)
select service_id, start_date, end_date, monday, tuesday, wednesday, thursday, friday, saturday, sunday
from (select *, row_number() over (partition by service_id order by source_row) as rn from t where service_id is not null)
where rn = 1
"""

COMPRESS_FARE_SEGMENTS_FROM_PAIRS = """
with p as (
  select *, case when lag(destination_seq) over w is null
                   or destination_seq <> lag(destination_seq) over w + 1
                   or amount_cents is distinct from lag(amount_cents) over w then 1 else 0 end as s
  from pairs window w as (partition by route_id, fare_product_id, origin_seq order by destination_seq)
), g as (
  select *, sum(s) over (partition by route_id, fare_product_id, origin_seq order by destination_seq
                         rows between unbounded preceding and current row) as island from p
)
select route_id, fare_product_id, origin_seq, min(destination_seq) as dest_from_seq,
       max(destination_seq) as dest_to_seq, any_value(amount_cents) as amount_cents, 1::tinyint as is_default
from g group by route_id, fare_product_id, origin_seq, island
"""

BUILD_FILE_MANIFEST = """
select path, octet_length(content)::bigint as bytes, sha256(content) as sha256,
       case when path like '%.json' then 'application/json' when path like '%.txt' then 'text/plain'
            when path like '%.sqlite' then 'application/x-sqlite3' end as content_type,
       sha256(content) || '  ' || path as line
from feed_files where snapshot = (select max(snapshot) from feed_files)
"""

APPROX_TOP_REQUESTED_ROUTES_EXACT = """
with r as (
  select (case when lower(trim(mode)) = 'ptram' then 'peak_tram' else lower(trim(mode)) end) || ':' ||
         (case when trim(route_id) similar to '[0-9]+' then regexp_replace(trim(route_id), '^0+(.)', '\\1')
               else trim(route_id) end) as route
  from journey_requests
)
select route, count(*) / (select count(*) from r) as share from r group by route
having count(*) / (select count(*) from r) >= 0.01
"""

# Jobs whose whole result these statements state exactly.
ORACLES: dict[str, str] = {
    "normalize_operators": NORMALIZE_OPERATORS,
    "pick_canonical_names": PICK_CANONICAL_NAMES,
    "find_unknown_route_refs": FIND_UNKNOWN_ROUTE_REFS,
    "normalize_calendars": NORMALIZE_CALENDARS,
    "build_file_manifest": BUILD_FILE_MANIFEST,
    "approx_top_requested_routes": APPROX_TOP_REQUESTED_ROUTES_EXACT,
}
