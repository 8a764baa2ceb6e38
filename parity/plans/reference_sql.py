"""DuckDB SQL stating what the migration-folder jobs return, to test them on the same tables.

Each constant computes one job's result with plain SQL over the tables
registered as views under their names (``legacy_accounts``,
``migrated_accounts``, ``legacy_positions``, ``migrated_positions``,
``lineitem``).  They are written independently of the Spark code: keys by
grouping and joins, multisets by sorting lists, records rebuilt field by
field in a fixed order.  Estimates, free-text renderings and schema reports
have no entry.
"""

from __future__ import annotations

from itertools import combinations

# Shared columns compared per pair, with the SQL that makes one side's value
# comparable (records rebuilt by field name, lists sorted).
POSITION_COLUMNS = ["ACCT_ID", "line_no", "instrument", "quantity", "market_value", "currency", "as_of", "status", "memo"]
ACCOUNT_COLUMNS = ["name", "segment", "balance", "opened_on", "tags", "profile", "HOUSING"]
_ASSET_FIELDS = [
    "assets_amount",
    "assets_channel_name",
    "assets_last_modified_source_system",
    "assets_reported_utc_timestamp",
    "assets_source",
    "assets_strategy_name",
    "untaxed_income_amount",
]
# Asset field -> income field it is derived from.
_INCOME_OF = {
    "assets_source": "INCM_SOURCE",
    "assets_channel_name": "INCOME_CHANNEL_NAME",
    "assets_strategy_name": "STRATEGY_NAME",
    "assets_last_modified_source_system": "INCOME_LAST_MODIFIED_SOURCE_SYSTEM",
    "assets_reported_utc_timestamp": "INCOME_REPORTED_TS",
    "assets_amount": "ASSETS_AMOUNT",
    "untaxed_income_amount": "UNTAXED_INCOME_AMOUNT",
}
_QUALIFIES = "(x.ASSETS_AMOUNT IS NOT NULL OR x.UNTAXED_INCOME_AMOUNT IS NOT NULL) AND x.INCM_SOURCE = 'CUSTOMER_PROVIDED'"


def _record(var: str, fields: list[str], source_of: dict[str, str] | None = None) -> str:
    source_of = source_of or {}
    body = ", ".join(f"'{f}': {var}.{source_of.get(f, f)}" for f in fields)
    return f"CASE WHEN {var} IS NULL THEN NULL ELSE {{{body}}} END"


def _account_value(col: str, side: str) -> str:
    c = f"{side}.{col}"
    if col == "tags":
        return f"list_sort({c})"
    if col == "profile":
        return f"CASE WHEN {c} IS NULL THEN NULL ELSE {{'city': {c}.city, 'since': {c}.since}} END"
    if col == "HOUSING":
        return f"list_sort(list_transform({c}, lambda x: {_record('x', ['cost', 'kind'])}))"
    return c


def _same(col: str, value) -> str:
    return f"({value(col, 's')} IS NOT DISTINCT FROM {value(col, 't')})"


def _position_value(col: str, side: str) -> str:
    return f"{side}.{col}"


def _once(table: str, key: str) -> str:
    return f"(SELECT * FROM {table} WHERE {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) = 1))"


def _paired(source: str, target: str, key: str) -> str:
    return f"{_once(source, key)} s JOIN {_once(target, key)} t ON s.{key} = t.{key}"


def _reconcile(source: str, target: str, keys: list[str]) -> str:
    null_any = " OR ".join(f"{k} IS NULL" for k in keys)
    norm = ", ".join(f"CASE WHEN {null_any} THEN NULL ELSE {k} END AS {k}" for k in keys)
    klist = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)

    return f"""
WITH s AS (SELECT {klist}, count(*) AS n FROM (SELECT {norm} FROM {source}) GROUP BY ALL),
t AS (SELECT {klist}, count(*) AS n FROM (SELECT {norm} FROM {target}) GROUP BY ALL),
k AS (SELECT {klist} FROM s UNION SELECT {klist} FROM t)
SELECT {", ".join(f"k.{x}" for x in keys)},
  CASE WHEN k.{keys[0]} IS NULL THEN 'null_key'
       WHEN coalesce(s.n, 0) > 1 OR coalesce(t.n, 0) > 1 THEN 'duplicate'
       WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra' ELSE 'ok' END AS status,
  CAST(coalesce(s.n, 0) AS BIGINT) AS n_source, CAST(coalesce(t.n, 0) AS BIGINT) AS n_target
FROM k LEFT JOIN s ON {on('k', 's')} LEFT JOIN t ON {on('k', 't')}
"""


RECONCILE_ACCOUNT_KEYS_SQL = _reconcile("legacy_accounts", "migrated_accounts", ["ACCT_ID"])
RECONCILE_POSITION_KEYS_SQL = _reconcile("legacy_positions", "migrated_positions", ["position_id"])
RECONCILE_LINE_KEYS_SQL = _reconcile("legacy_positions", "migrated_positions", ["ACCT_ID", "line_no"])

ACCOUNT_KEY_VIOLATIONS_SQL = f"SELECT ACCT_ID, status FROM ({RECONCILE_ACCOUNT_KEYS_SQL}) WHERE status <> 'ok'"

FIRST_ACCOUNT_KEY_VIOLATION_SQL = (
    f"SELECT * FROM ({RECONCILE_ACCOUNT_KEYS_SQL}) WHERE status <> 'ok' ORDER BY ACCT_ID NULLS LAST LIMIT 1"
)


def _status_counts(pair: str, reconcile: str) -> str:
    return f"""
SELECT '{pair}' AS pair, st.status, CAST(count(r.status) AS BIGINT) AS n_keys,
  CAST(coalesce(sum(r.n_source), 0) AS BIGINT) AS n_source_rows,
  CAST(coalesce(sum(r.n_target), 0) AS BIGINT) AS n_target_rows
FROM (VALUES ('null_key'), ('duplicate'), ('missing'), ('extra'), ('ok')) st(status)
LEFT JOIN ({reconcile}) r ON r.status = st.status
GROUP BY st.status
"""


KEY_STATUS_COUNTS_SQL = (
    _status_counts("accounts", RECONCILE_ACCOUNT_KEYS_SQL)
    + " UNION ALL "
    + _status_counts("positions", RECONCILE_POSITION_KEYS_SQL)
)

DUPLICATE_LINE_ITEM_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS n_rows FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""


def _side_stats(source: str, target: str, key: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{side}' AS side, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count(*) - count({key}) AS BIGINT) AS n_null_keys, "
        f"CAST(count(DISTINCT {key}) AS BIGINT) AS n_distinct_keys FROM {table}"
        for side, table in (("source", source), ("target", target))
    )


ACCOUNT_SIDE_STATS_SQL = _side_stats("legacy_accounts", "migrated_accounts", "ACCT_ID")
POSITION_SIDE_STATS_SQL = _side_stats("legacy_positions", "migrated_positions", "position_id")

PAIR_POSITION_VALUES_SQL = """
SELECT s.position_id, s.quantity AS source_quantity, t.quantity AS target_quantity,
       s.market_value AS source_market_value, t.market_value AS target_market_value, t.loaded_at
FROM legacy_positions s JOIN migrated_positions t ON s.position_id = t.position_id
"""

SAMPLE_POSITION_PAIRS_SQL = f"""
SELECT s.position_id, s.quantity AS source_quantity, t.quantity AS target_quantity,
       s.market_value AS source_market_value, t.market_value AS target_market_value
FROM {_paired("legacy_positions", "migrated_positions", "position_id")}
ORDER BY s.position_id LIMIT 100
"""

MATCH_POSITION_COLUMNS_SQL = (
    "SELECT s.position_id, "
    + ", ".join(f"{_same(c, _position_value)} AS {c}_match" for c in POSITION_COLUMNS)
    + f" FROM {_paired('legacy_positions', 'migrated_positions', 'position_id')}"
)

LEGACY_POSITION_COLUMN_VERDICTS_SQL = (
    "SELECT s.position_id, "
    + ", ".join(f"coalesce(s.{c} = t.{c}, true) AS {c}_pass" for c in POSITION_COLUMNS)
    + f" FROM {_paired('legacy_positions', 'migrated_positions', 'position_id')}"
)


def _differing(columns: list[str], value) -> str:
    ordered = sorted(columns)
    parts = ", ".join(f"CASE WHEN NOT {_same(c, value)} THEN '{c}' END" for c in ordered)
    return f"concat_ws(',', {parts})"


POSITION_ROW_MISMATCHES_SQL = f"""
SELECT position_id, columns FROM (
  SELECT s.position_id, {_differing(POSITION_COLUMNS, _position_value)} AS columns
  FROM {_paired("legacy_positions", "migrated_positions", "position_id")}
) WHERE columns <> ''
"""

FIRST_POSITION_MISMATCH_SQL = f"SELECT * FROM ({POSITION_ROW_MISMATCHES_SQL}) ORDER BY position_id LIMIT 1"

POSITION_MISMATCHES_BY_LOAD_BATCH_SQL = f"""
SELECT t.load_batch, count(*) AS n_checked, count(*) FILTER (WHERE {_differing(POSITION_COLUMNS, _position_value)} <> '') AS n_mismatched
FROM {_paired("legacy_positions", "migrated_positions", "position_id")}
GROUP BY t.load_batch
"""

ACCOUNT_ROW_MISMATCHES_SQL = f"""
SELECT ACCT_ID, columns FROM (
  SELECT s.ACCT_ID, {_differing(ACCOUNT_COLUMNS, _account_value)} AS columns
  FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
) WHERE columns <> ''
"""

MATCH_ACCOUNT_SCALARS_SQL = (
    "SELECT s.ACCT_ID, "
    + ", ".join(f"{_same(c, _account_value)} AS {c}_match" for c in ["name", "segment", "balance", "opened_on"])
    + f" FROM {_paired('legacy_accounts', 'migrated_accounts', 'ACCT_ID')}"
)
MATCH_ACCOUNT_TAGS_SQL = (
    f"SELECT s.ACCT_ID, {_same('tags', _account_value)} AS tags_match "
    f"FROM {_paired('legacy_accounts', 'migrated_accounts', 'ACCT_ID')}"
)
MATCH_ACCOUNT_PROFILES_SQL = (
    f"SELECT s.ACCT_ID, {_same('profile', _account_value)} AS profile_match "
    f"FROM {_paired('legacy_accounts', 'migrated_accounts', 'ACCT_ID')}"
)
MATCH_ACCOUNT_HOUSING_SQL = (
    f"SELECT s.ACCT_ID, {_same('HOUSING', _account_value)} AS housing_match "
    f"FROM {_paired('legacy_accounts', 'migrated_accounts', 'ACCT_ID')}"
)
LEGACY_TAGS_VERDICTS_SQL = f"""
SELECT s.ACCT_ID, coalesce(list_sort(s.tags) = list_sort(t.tags), true) AS tags_pass
FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
"""
LEGACY_PROFILE_VERDICTS_SQL = f"""
SELECT s.ACCT_ID,
  (s.profile.city IS NOT DISTINCT FROM t.profile.city)
  AND (date_trunc('millisecond', s.profile.since) IS NOT DISTINCT FROM date_trunc('millisecond', t.profile.since))
  AS profile_pass
FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
"""
LEGACY_HOUSING_VERDICTS_SQL = f"""
SELECT s.ACCT_ID,
  CASE WHEN s.HOUSING IS NULL OR t.HOUSING IS NULL THEN true ELSE
    list_sort(list_transform(s.HOUSING, lambda x: {{'cost': x.cost, 'kind': x.kind}}))
    IS NOT DISTINCT FROM list_sort(list_transform(t.HOUSING, lambda x: {{'cost': x.cost, 'kind': x.kind}}))
  END AS housing_pass
FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
"""


def _column_counts(pair: str, columns: list[str], value, source: str, target: str, key: str) -> str:
    aggs = ", ".join(f"count(*) FILTER (WHERE NOT {_same(c, value)}) AS m_{i}" for i, c in enumerate(columns))
    rows = " UNION ALL ".join(
        f"SELECT '{pair}' AS pair, '{c}' AS column_name, n AS n_checked, m_{i} AS n_mismatched FROM a"
        for i, c in enumerate(columns)
    )
    return f"(WITH a AS (SELECT count(*) AS n, {aggs} FROM {_paired(source, target, key)}) {rows})"


COLUMN_MISMATCH_COUNTS_SQL = (
    _column_counts("accounts", ACCOUNT_COLUMNS, _account_value, "legacy_accounts", "migrated_accounts", "ACCT_ID")
    + " UNION ALL "
    + _column_counts(
        "positions", POSITION_COLUMNS, _position_value, "legacy_positions", "migrated_positions", "position_id"
    )
)


def _null_swaps(pair: str, columns: list[str], source: str, target: str, key: str) -> str:
    aggs = ", ".join(
        f"count(*) FILTER (WHERE s.{c} IS NOT NULL AND t.{c} IS NULL) AS l_{i}, "
        f"count(*) FILTER (WHERE s.{c} IS NULL AND t.{c} IS NOT NULL) AS g_{i}"
        for i, c in enumerate(columns)
    )
    rows = " UNION ALL ".join(
        f"SELECT '{pair}' AS pair, '{c}' AS column_name, l_{i} AS n_lost, g_{i} AS n_gained FROM a"
        for i, c in enumerate(columns)
    )
    return f"(WITH a AS (SELECT {aggs} FROM {_paired(source, target, key)}) {rows})"


ONE_SIDED_NULL_COUNTS_SQL = (
    _null_swaps("accounts", ACCOUNT_COLUMNS, "legacy_accounts", "migrated_accounts", "ACCT_ID")
    + " UNION ALL "
    + _null_swaps("positions", POSITION_COLUMNS, "legacy_positions", "migrated_positions", "position_id")
)

ACCOUNT_ARRAY_NULL_SWAPS_SQL = f"""
WITH p AS (SELECT s.tags AS st, t.tags AS tt, s.HOUSING AS sh, t.HOUSING AS th
           FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")})
SELECT 'tags' AS column_name, count(*) FILTER (WHERE st IS NULL AND len(tt) = 0) AS n_null_to_empty,
       count(*) FILTER (WHERE len(st) = 0 AND tt IS NULL) AS n_empty_to_null FROM p
UNION ALL
SELECT 'HOUSING', count(*) FILTER (WHERE sh IS NULL AND len(th) = 0),
       count(*) FILTER (WHERE len(sh) = 0 AND th IS NULL) FROM p
"""

# Income-to-assets rule ------------------------------------------------------------------

_CASE = f"""CASE WHEN coalesce(len(assets) > 0, false) THEN 'carry'
     WHEN coalesce(list_bool_or(list_transform(INCOME, lambda x: coalesce({_QUALIFIES}, false))), false) THEN 'derive'
     ELSE 'empty' END"""

ACCOUNT_HAS_ASSETS_SQL = "SELECT ACCT_ID, coalesce(len(assets) > 0, false) AS has_assets FROM legacy_accounts"

ACCOUNT_HAS_QUALIFYING_SQL = f"""
SELECT ACCT_ID, coalesce(list_bool_or(list_transform(INCOME, lambda x: coalesce({_QUALIFIES}, false))), false)
  AS has_qualifying FROM legacy_accounts
"""

ACCOUNT_RULE_CASES_SQL = f"SELECT ACCT_ID, {_CASE} AS rule_case FROM legacy_accounts"

QUALIFYING_INCOME_COUNTS_SQL = f"""
SELECT ACCT_ID, CAST(len(INCOME) AS INTEGER) AS n_income,
  CAST(coalesce(len(list_filter(INCOME, lambda x: coalesce({_QUALIFIES}, false))), 0) AS INTEGER) AS n_qualifying
FROM legacy_accounts
"""

QUALIFYING_INCOME_RECORDS_SQL = f"""
SELECT ACCT_ID, r.INCM_SOURCE, r.INCOME_CHANNEL_NAME, r.STRATEGY_NAME, r.INCOME_LAST_MODIFIED_SOURCE_SYSTEM,
       r.INCOME_REPORTED_TS, r.ASSETS_AMOUNT, r.UNTAXED_INCOME_AMOUNT
FROM (SELECT ACCT_ID, unnest(INCOME) AS r FROM legacy_accounts)
WHERE (r.ASSETS_AMOUNT IS NOT NULL OR r.UNTAXED_INCOME_AMOUNT IS NOT NULL) AND r.INCM_SOURCE = 'CUSTOMER_PROVIDED'
"""

INCOME_AS_ASSET_RECORDS_SQL = (
    "SELECT ACCT_ID, "
    + ", ".join(f"r.{_INCOME_OF[f]} AS {f}" for f in _INCOME_OF)
    + " FROM (SELECT ACCT_ID, unnest(INCOME) AS r FROM legacy_accounts) WHERE r IS NOT NULL"
)

RULE_INPUT_ROWS_SQL = """
SELECT 'source' AS side, ACCT_ID, CAST(len(INCOME) AS INTEGER) AS n_income, CAST(len(assets) AS INTEGER) AS n_assets
FROM legacy_accounts
UNION ALL
SELECT 'target', ACCT_ID, CAST(NULL AS INTEGER), CAST(len(assets) AS INTEGER) FROM migrated_accounts
"""

_EXPECTED_DERIVED = (
    "list_sort(list_transform(list_filter(s.INCOME, lambda x: coalesce("
    + _QUALIFIES
    + ", false)), lambda x: "
    + _record("x", _ASSET_FIELDS, _INCOME_OF)
    + "))"
)
_CARRIED = f"list_sort(list_transform(s.assets, lambda x: {_record('x', _ASSET_FIELDS)}))"
_TARGET_ASSETS = f"list_sort(list_transform(t.assets, lambda x: {_record('x', _ASSET_FIELDS)}))"
_CASE_S = _CASE.replace("len(assets)", "len(s.assets)").replace("(INCOME,", "(s.INCOME,")

CHECK_ACCOUNT_MIGRATION_SQL = f"""
SELECT ACCT_ID, rule_case,
  CASE rule_case
    WHEN 'carry' THEN t_assets IS NOT NULL AND carried IS NOT DISTINCT FROM target_assets
    WHEN 'derive' THEN t_assets IS NOT NULL AND derived IS NOT DISTINCT FROM target_assets
    ELSE coalesce(len(t_assets) = 0, true) END AS ok
FROM (
  SELECT s.ACCT_ID, {_CASE_S} AS rule_case, t.assets AS t_assets,
         {_CARRIED} AS carried, {_EXPECTED_DERIVED} AS derived, {_TARGET_ASSETS} AS target_assets
  FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
)
"""

CHECK_CARRIED_ASSETS_SQL = f"SELECT ACCT_ID, ok FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) WHERE rule_case = 'carry'"
CHECK_DERIVED_ASSETS_SQL = f"SELECT ACCT_ID, ok FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) WHERE rule_case = 'derive'"
CHECK_EMPTY_ASSETS_SQL = f"SELECT ACCT_ID, ok FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) WHERE rule_case = 'empty'"

ACCOUNT_RULE_VERDICTS_SQL = f"""
SELECT c.rule_case, count(m.ACCT_ID) AS n_checked, count(*) FILTER (WHERE NOT m.ok) AS n_failed,
       count(*) FILTER (WHERE NOT m.ok) = 0 AS passed
FROM (VALUES ('carry'), ('derive'), ('empty')) c(rule_case)
LEFT JOIN ({CHECK_ACCOUNT_MIGRATION_SQL}) m ON m.rule_case = c.rule_case
GROUP BY c.rule_case
"""

FIRST_RULE_VIOLATION_SQL = (
    f"SELECT ACCT_ID, rule_case FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) WHERE NOT ok ORDER BY ACCT_ID LIMIT 1"
)

RULE_FAILURES_BY_LOAD_BATCH_SQL = f"""
SELECT t.load_batch, m.rule_case, count(*) AS n_checked, count(*) FILTER (WHERE NOT m.ok) AS n_failed
FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) m JOIN {_once("migrated_accounts", "ACCT_ID")} t ON m.ACCT_ID = t.ACCT_ID
GROUP BY t.load_batch, m.rule_case
"""

UNKNOWN_QUALIFICATION_ROWS_SQL = f"""
SELECT s.ACCT_ID, coalesce(len(t.assets) > 0, false) AS target_has_assets
FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
WHERE coalesce(len(s.assets), 0) = 0
  AND (s.INCOME IS NULL OR (
        NOT coalesce(list_bool_or(list_transform(s.INCOME, lambda x: coalesce({_QUALIFIES}, false))), false)
        AND coalesce(list_bool_or(list_transform(s.INCOME, lambda x:
              x IS NOT NULL AND (x.ASSETS_AMOUNT IS NOT NULL OR x.UNTAXED_INCOME_AMOUNT IS NOT NULL)
              AND x.INCM_SOURCE IS NULL)), false)))
"""

ASSETS_RECORD_DIFF_SQL = f"""
WITH m AS (
  SELECT s.ACCT_ID, {_CASE_S} AS rule_case, t.assets AS t_assets,
         {_CARRIED} AS carried, {_EXPECTED_DERIVED} AS derived, {_TARGET_ASSETS} AS target_assets
  FROM {_paired("legacy_accounts", "migrated_accounts", "ACCT_ID")}
),
f AS (
  SELECT ACCT_ID, rule_case,
    CASE rule_case WHEN 'carry' THEN carried WHEN 'derive' THEN derived ELSE [] END AS expected,
    coalesce(target_assets, []) AS held
  FROM m
  WHERE NOT CASE rule_case
    WHEN 'carry' THEN t_assets IS NOT NULL AND carried IS NOT DISTINCT FROM target_assets
    WHEN 'derive' THEN t_assets IS NOT NULL AND derived IS NOT DISTINCT FROM target_assets
    ELSE coalesce(len(t_assets) = 0, true) END
),
e AS (SELECT ACCT_ID, rule_case, unnest(expected) AS rec, 1 AS ce, 0 AS ct FROM f
      UNION ALL SELECT ACCT_ID, rule_case, unnest(held) AS rec, 0, 1 FROM f),
g AS (SELECT ACCT_ID, rule_case, rec, sum(ce) AS ce, sum(ct) AS ct FROM e GROUP BY ALL)
SELECT f.ACCT_ID, f.rule_case,
  CAST(coalesce(sum(greatest(g.ce - g.ct, 0)), 0) AS BIGINT) AS n_missing,
  CAST(coalesce(sum(greatest(g.ct - g.ce, 0)), 0) AS BIGINT) AS n_unexpected
FROM f LEFT JOIN g ON f.ACCT_ID = g.ACCT_ID
GROUP BY f.ACCT_ID, f.rule_case
"""

# Whole checks ---------------------------------------------------------------------------


def _stages(reconcile: str, mismatches: str, rules: str | None) -> str:
    rule_row = ""
    if rules:
        rule_row = f"""
UNION ALL
SELECT 'rules', CASE WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END, n_checked, n_failed FROM (
  SELECT count(*) AS n_checked, count(*) FILTER (WHERE NOT ok) AS n_failed FROM ({rules}))"""
    return f"""
SELECT 'keys' AS stage, CASE WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END AS status, n_checked, n_failed FROM (
  SELECT count(*) AS n_checked, count(*) FILTER (WHERE status <> 'ok') AS n_failed FROM ({reconcile}))
UNION ALL
SELECT 'content', CASE WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END, n_checked, n_failed FROM (
  SELECT (SELECT count(*) FROM ({reconcile}) WHERE status = 'ok') AS n_checked,
         (SELECT count(*) FROM ({mismatches})) AS n_failed){rule_row}
"""


VALIDATE_ACCOUNTS_ALL_STAGES_SQL = _stages(
    RECONCILE_ACCOUNT_KEYS_SQL, ACCOUNT_ROW_MISMATCHES_SQL, CHECK_ACCOUNT_MIGRATION_SQL
)
VALIDATE_POSITIONS_SQL = _stages(RECONCILE_POSITION_KEYS_SQL, POSITION_ROW_MISMATCHES_SQL, None)

_LINE_COLUMNS = ["position_id", "instrument", "quantity", "market_value", "currency", "as_of", "status", "memo"]
_LINE_PAIRED = (
    "(SELECT * FROM legacy_positions WHERE (ACCT_ID, line_no) IN (SELECT (ACCT_ID, line_no) FROM legacy_positions "
    "WHERE ACCT_ID IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL HAVING count(*) = 1)) s "
    "JOIN (SELECT * FROM migrated_positions WHERE (ACCT_ID, line_no) IN (SELECT (ACCT_ID, line_no) FROM "
    "migrated_positions WHERE ACCT_ID IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL HAVING count(*) = 1)) t "
    "ON s.ACCT_ID = t.ACCT_ID AND s.line_no = t.line_no"
)
LINE_KEY_MISMATCHES_SQL = f"""
SELECT * FROM (SELECT s.ACCT_ID, s.line_no, {_differing(_LINE_COLUMNS, _position_value)} AS columns FROM {_LINE_PAIRED})
WHERE columns <> ''
"""
VALIDATE_POSITIONS_BY_LINE_KEY_SQL = _stages(RECONCILE_LINE_KEYS_SQL, LINE_KEY_MISMATCHES_SQL, None)

VALIDATE_ACCOUNTS_SQL = f"""
WITH a AS ({VALIDATE_ACCOUNTS_ALL_STAGES_SQL}),
k AS (SELECT status FROM a WHERE stage = 'keys'),
c AS (SELECT status FROM a WHERE stage = 'content')
SELECT stage,
  CASE WHEN stage = 'content' AND (SELECT status FROM k) = 'failed' THEN 'skipped'
       WHEN stage = 'rules' AND ((SELECT status FROM k) = 'failed' OR (SELECT status FROM c) = 'failed') THEN 'skipped'
       ELSE status END AS status,
  CASE WHEN stage = 'content' AND (SELECT status FROM k) = 'failed' THEN NULL
       WHEN stage = 'rules' AND ((SELECT status FROM k) = 'failed' OR (SELECT status FROM c) = 'failed') THEN NULL
       ELSE n_checked END AS n_checked,
  CASE WHEN stage = 'content' AND (SELECT status FROM k) = 'failed' THEN NULL
       WHEN stage = 'rules' AND ((SELECT status FROM k) = 'failed' OR (SELECT status FROM c) = 'failed') THEN NULL
       ELSE n_failed END AS n_failed
FROM a
"""

VALIDATE_TABLE_PAIRS_SQL = (
    f"SELECT 'accounts' AS pair, * FROM ({VALIDATE_ACCOUNTS_ALL_STAGES_SQL}) "
    f"UNION ALL SELECT 'positions', * FROM ({VALIDATE_POSITIONS_SQL})"
)

LEGACY_POSITION_VERDICTS_SQL = f"""
WITH k AS (
  SELECT (SELECT count(*) FROM legacy_positions WHERE position_id IS NULL) = 0
     AND (SELECT count(*) FROM migrated_positions WHERE position_id IS NULL) = 0
     AND NOT EXISTS (SELECT 1 FROM legacy_positions s WHERE position_id IS NOT NULL
                     AND position_id NOT IN (SELECT position_id FROM migrated_positions WHERE position_id IS NOT NULL))
     AND NOT EXISTS (SELECT 1 FROM migrated_positions t WHERE position_id IS NOT NULL
                     AND position_id NOT IN (SELECT position_id FROM legacy_positions WHERE position_id IS NOT NULL))
     AS keys_passed),
c AS (
  SELECT NOT EXISTS (
    SELECT 1 FROM legacy_positions s JOIN migrated_positions t ON s.position_id = t.position_id
    WHERE {" OR ".join(f"(s.{c} <> t.{c})" for c in POSITION_COLUMNS)}) AS all_same)
SELECT keys_passed, CASE WHEN keys_passed THEN all_same END AS content_passed,
       keys_passed AND coalesce(all_same, false) AS overall_passed
FROM k, c
"""

ACCOUNT_VIOLATIONS_SQL = f"""
SELECT ACCT_ID, 'keys' AS stage, status AS detail FROM ({RECONCILE_ACCOUNT_KEYS_SQL}) WHERE status <> 'ok'
UNION ALL
SELECT ACCT_ID, 'content', columns FROM ({ACCOUNT_ROW_MISMATCHES_SQL})
UNION ALL
SELECT ACCT_ID, 'rules', rule_case FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) WHERE NOT ok
"""

KEY_STATUS_BY_LOAD_BATCH_SQL = f"""
SELECT t.load_batch, r.status, CAST(count(*) AS BIGINT) AS n_rows
FROM migrated_positions t JOIN ({RECONCILE_POSITION_KEYS_SQL}) r ON t.position_id IS NOT DISTINCT FROM r.position_id
GROUP BY t.load_batch, r.status
"""

_LATEST_POSITIONS = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in [*POSITION_COLUMNS, "load_batch"])
    + ") AS rn FROM migrated_positions WHERE position_id IS NOT NULL) WHERE rn = 1 "
    "UNION ALL SELECT * FROM migrated_positions WHERE position_id IS NULL)"
)
VALIDATE_POSITIONS_LATEST_DELIVERY_SQL = _stages(
    _reconcile("legacy_positions", _LATEST_POSITIONS, ["position_id"]),
    f"""
SELECT position_id, columns FROM (
  SELECT s.position_id, {_differing(POSITION_COLUMNS, _position_value)} AS columns
  FROM {_once("legacy_positions", "position_id")} s JOIN {_once(_LATEST_POSITIONS, "position_id")} t
  ON s.position_id = t.position_id
) WHERE columns <> ''
""",
    None,
)

_INCOME_FIELDS = [
    "INCM_SOURCE",
    "INCOME_CHANNEL_NAME",
    "STRATEGY_NAME",
    "INCOME_LAST_MODIFIED_SOURCE_SYSTEM",
    "INCOME_REPORTED_TS",
    "ASSETS_AMOUNT",
    "UNTAXED_INCOME_AMOUNT",
]


def _versions(table: str, key: str, forms: list[str]) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
  CASE WHEN count(*) = 1 THEN 'copies' ELSE 'conflicting' END AS kind
FROM (SELECT {key}, {", ".join(forms)}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY {key} HAVING sum(n) > 1
"""


def _account_forms(with_income: bool, with_branch: bool) -> list[str]:
    forms = [
        "name",
        "segment",
        "balance",
        "opened_on",
        "list_sort(tags) AS tags",
        "CASE WHEN profile IS NULL THEN NULL ELSE {'city': profile.city, 'since': profile.since} END AS profile",
        f"list_sort(list_transform(HOUSING, lambda x: {_record('x', ['cost', 'kind'])})) AS housing",
        f"list_sort(list_transform(assets, lambda x: {_record('x', _ASSET_FIELDS)})) AS assets",
    ]
    if with_income:
        forms.append(f"list_sort(list_transform(INCOME, lambda x: {_record('x', _INCOME_FIELDS)})) AS income")
    if with_branch:
        forms += ["legacy_branch", "extracted_at"]
    else:
        forms += ["migrated_at", "load_batch"]
    return forms


DUPLICATE_KEY_KINDS_SQL = " UNION ALL ".join(
    [
        _versions("legacy_accounts", "ACCT_ID", _account_forms(True, True)),
        _versions("migrated_accounts", "ACCT_ID", _account_forms(False, False)),
        _versions("legacy_positions", "position_id", POSITION_COLUMNS),
        _versions("migrated_positions", "position_id", [*POSITION_COLUMNS, "loaded_at", "load_batch"]),
    ]
)


def _housing_text(table: str, side: str) -> str:
    record = (
        "CASE WHEN x IS NULL THEN 'null' ELSE '{' || concat_ws(',', "
        "CASE WHEN x.cost IS NOT NULL THEN '\"cost\":' || CAST(x.cost AS VARCHAR) END, "
        "CASE WHEN x.kind IS NOT NULL THEN '\"kind\":' || CAST(to_json(x.kind) AS VARCHAR) END) || '}' END"
    )
    return (
        f"SELECT '{side}' AS side, ACCT_ID, CASE WHEN HOUSING IS NULL THEN NULL ELSE "
        f"'[' || array_to_string(list_sort(list_transform(HOUSING, lambda x: {record})), ',') || ']' END AS housing_text "
        f"FROM {table} WHERE ACCT_ID IS NOT NULL"
    )


HOUSING_TEXTS_SQL = _housing_text("legacy_accounts", "source") + " UNION ALL " + _housing_text("migrated_accounts", "target")

def _drift(pair: str, columns: list[str], source: str, target: str, key: str) -> str:
    def blanks(x: str) -> str:
        return f"trim(regexp_replace({x}, '[ \\t\\n\\r]+', ' ', 'g'))"

    parts = []
    for c in columns:
        a, b = f"s.{c}", f"t.{c}"
        kind = f"""CASE WHEN {a} IS NOT DISTINCT FROM {b} THEN NULL
      WHEN {b} IS NULL THEN 'lost' WHEN {a} IS NULL THEN 'gained'
      WHEN nfc_normalize({a}) = nfc_normalize({b}) THEN 'unicode_form'
      WHEN {blanks(a)} = {blanks(b)} THEN 'blanks'
      WHEN lower({a}) = lower({b}) THEN 'case'
      WHEN nfc_normalize(lower({blanks(a)})) = nfc_normalize(lower({blanks(b)})) THEN 'cosmetic'
      ELSE 'other' END"""
        parts.append(f"SELECT '{c}' AS column_name, {kind} AS drift_kind FROM {_paired(source, target, key)}")
    body = " UNION ALL ".join(parts)
    return f"""SELECT '{pair}' AS pair, column_name, drift_kind, count(*) AS n_keys
FROM ({body}) WHERE drift_kind IS NOT NULL GROUP BY column_name, drift_kind"""


STRING_DRIFT_KINDS_SQL = (
    _drift("accounts", ["name", "segment"], "legacy_accounts", "migrated_accounts", "ACCT_ID")
    + " UNION ALL "
    + _drift("positions", ["currency", "instrument", "memo", "status"], "legacy_positions", "migrated_positions", "position_id")
)

def _numeric_drift(pair: str, columns: list[str], source: str, target: str, key: str) -> str:
    parts = []
    for c in columns:
        rounding = ""
        if c == "market_value":  # the only floating-point column
            rounding = f"""WHEN isnan(s.{c}) OR isnan(t.{c}) THEN 'nan' WHEN isinf(s.{c}) OR isinf(t.{c}) THEN 'infinite'
      WHEN abs(s.{c} - t.{c}) <= greatest(abs(s.{c}), abs(t.{c})) * 1e-12 THEN 'rounding'"""
        kind = f"""CASE WHEN s.{c} IS NOT DISTINCT FROM t.{c} THEN NULL
      WHEN t.{c} IS NULL THEN 'lost' WHEN s.{c} IS NULL THEN 'gained' {rounding}
      WHEN abs(s.{c} - t.{c}) <= 0.01 THEN 'within_0.01'
      WHEN abs(s.{c} - t.{c}) <= 1 THEN 'within_1'
      ELSE 'larger' END"""
        parts.append(f"SELECT '{c}' AS column_name, {kind} AS drift_kind FROM {_paired(source, target, key)}")
    body = " UNION ALL ".join(parts)
    return f"""SELECT '{pair}' AS pair, column_name, drift_kind, count(*) AS n_keys
FROM ({body}) WHERE drift_kind IS NOT NULL GROUP BY column_name, drift_kind"""


NUMERIC_DRIFT_KINDS_SQL = (
    _numeric_drift("accounts", ["balance"], "legacy_accounts", "migrated_accounts", "ACCT_ID")
    + " UNION ALL "
    + _numeric_drift(
        "positions", ["ACCT_ID", "line_no", "market_value", "quantity"], "legacy_positions", "migrated_positions", "position_id"
    )
)

# Job name -> SQL stating its result.
_POSITION_KEY_COLUMNS = sorted([*POSITION_COLUMNS, "position_id"])


def _key_candidate(columns: tuple[str, ...]) -> str:
    keys = ", ".join(f"{c} AS k{i}" for i, c in enumerate(columns))
    given = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    same = " AND ".join(f"s.k{i} = t.k{i}" for i in range(len(columns)))

    def side(table: str) -> str:
        return f"(SELECT {keys}, count(*) AS n FROM {table} WHERE {given} GROUP BY {', '.join(columns)})"

    s, t = side("legacy_positions"), side("migrated_positions")
    return f"""SELECT '{",".join(columns)}' AS columns,
  (SELECT count(*) FROM {s} WHERE n = 1) AS n_source_single, (SELECT count(*) FROM {t} WHERE n = 1) AS n_target_single,
  (SELECT count(*) FROM {s} s JOIN {t} t ON {same} WHERE s.n = 1 AND t.n = 1) AS n_matched,
  (SELECT count(*) FROM {s} WHERE n = 1) = (SELECT count(*) FROM legacy_positions) AS is_source_key,
  (SELECT count(*) FROM {t} WHERE n = 1) = (SELECT count(*) FROM migrated_positions) AS is_target_key"""


POSITION_KEY_CANDIDATES_SQL = " UNION ALL ".join(
    _key_candidate(c) for n in (1, 2) for c in combinations(_POSITION_KEY_COLUMNS, n)
)

INSTRUMENT_TOTALS_SQL = """
SELECT *, target_units - source_units AS difference, target_units = source_units AS balanced FROM (
  SELECT instrument, count(*) FILTER (side = 's') AS n_source, count(*) FILTER (side = 't') AS n_target,
    coalesce(sum(quantity) FILTER (side = 's'), 0) AS source_units, coalesce(sum(quantity) FILTER (side = 't'), 0) AS target_units
  FROM (SELECT 's' AS side, instrument, quantity FROM legacy_positions
        UNION ALL SELECT 't', instrument, quantity FROM migrated_positions)
  GROUP BY instrument)
"""

ACCOUNTS_MISSING_FOR_POSITIONS_SQL = """
SELECT ACCT_ID, count(DISTINCT position_id) AS n_positions,
  CASE WHEN ACCT_ID IN (SELECT ACCT_ID FROM legacy_accounts) THEN 'lost' ELSE 'absent_before' END AS cause
FROM migrated_positions p
WHERE NOT EXISTS (SELECT 1 FROM migrated_accounts a WHERE a.ACCT_ID = p.ACCT_ID) GROUP BY ACCT_ID
"""

UNMATCHED_POSITION_ORIGINS_SQL = """
SELECT m.position_id, m.ACCT_ID, m.line_no,
  CASE WHEN NOT EXISTS (SELECT 1 FROM legacy_positions l WHERE l.ACCT_ID = m.ACCT_ID AND l.line_no = m.line_no) THEN 'new'
       WHEN EXISTS (SELECT 1 FROM legacy_positions l WHERE l.ACCT_ID = m.ACCT_ID AND l.line_no = m.line_no
                    AND NOT EXISTS (SELECT 1 FROM migrated_positions x WHERE x.position_id = l.position_id)) THEN 'renumbered'
       ELSE 'copy' END AS origin
FROM migrated_positions m
WHERE NOT EXISTS (SELECT 1 FROM legacy_positions l WHERE l.position_id = m.position_id)
"""


def _of_run(sql: str, run: str) -> str:
    return sql.replace("migrated_accounts", run)


def _run_results(run: str) -> str:
    return _of_run(f"""
SELECT k.ACCT_ID, CASE WHEN k.status <> 'ok' THEN 'keys' WHEN m.ACCT_ID IS NOT NULL THEN 'content'
  WHEN NOT r.ok THEN 'rules' ELSE 'ok' END AS result
FROM ({RECONCILE_ACCOUNT_KEYS_SQL}) k LEFT JOIN ({ACCOUNT_ROW_MISMATCHES_SQL}) m ON m.ACCT_ID = k.ACCT_ID
LEFT JOIN ({CHECK_ACCOUNT_MIGRATION_SQL}) r ON r.ACCT_ID = k.ACCT_ID
WHERE k.ACCT_ID IS NOT NULL AND k.n_source > 0""", run)


COMPARE_RUNS_SQL = f"""
SELECT a.result AS first_run, b.result AS second_run, count(*) AS n_accounts
FROM ({_run_results("migrated_accounts")}) a JOIN ({_run_results("remigrated_accounts")}) b ON a.ACCT_ID = b.ACCT_ID
GROUP BY ALL
"""


def _single_account_stages(run: str) -> str:
    return _of_run(f"""
SELECT 'migrated_accounts' AS target, st.stage,
  CASE WHEN st.i = 3 AND c.content > 0 THEN 'skipped' WHEN st.i = 2 AND c.content > 0 OR st.i = 3 AND c.rules > 0 THEN 'failed'
       ELSE 'passed' END AS status,
  CASE WHEN st.i < 3 OR c.content = 0 THEN c.kept END AS n_checked,
  CASE WHEN st.i = 1 THEN 0 WHEN st.i = 2 THEN c.content WHEN c.content = 0 THEN c.rules END AS n_failed
FROM (VALUES (1, 'keys'), (2, 'content'), (3, 'rules')) st(i, stage),
  (SELECT (SELECT count(*) FROM ({RECONCILE_ACCOUNT_KEYS_SQL}) WHERE status = 'ok') AS kept,
          (SELECT count(*) FROM ({ACCOUNT_ROW_MISMATCHES_SQL})) AS content,
          (SELECT count(*) FROM ({CHECK_ACCOUNT_MIGRATION_SQL}) WHERE NOT ok) AS rules) c""", run)


VALIDATE_SINGLE_ACCOUNTS_SQL = " UNION ALL ".join(_single_account_stages(r) for r in ("migrated_accounts", "remigrated_accounts"))

_LATEST_ACCOUNTS = "(SELECT * FROM legacy_accounts QUALIFY row_number() OVER (PARTITION BY ACCT_ID ORDER BY extracted_at DESC) = 1)"
_LATEST_MISMATCHES = ACCOUNT_ROW_MISMATCHES_SQL.replace("legacy_accounts", _LATEST_ACCOUNTS)
_LATEST_RULE_CHECK = CHECK_ACCOUNT_MIGRATION_SQL.replace("legacy_accounts", _LATEST_ACCOUNTS)

REPAIR_ACCOUNTS_SQL = f"""
SELECT k.ACCT_ID, CASE WHEN k.n_source = 0 THEN 'delete' WHEN k.n_target = 0 THEN 'insert'
  WHEN k.n_target = 1 AND m.ACCT_ID IS NULL AND r.ok THEN 'keep' ELSE 'replace' END AS action, k.n_target
FROM ({RECONCILE_ACCOUNT_KEYS_SQL}) k LEFT JOIN ({_LATEST_MISMATCHES}) m ON m.ACCT_ID = k.ACCT_ID
LEFT JOIN ({_LATEST_RULE_CHECK}) r ON r.ACCT_ID = k.ACCT_ID
"""

# Verdicts of both runs from the full tables.
CHANGED_POSITIONS_SQL = """
WITH runs AS (SELECT unnest([false, true]) AS now),
seen AS (
    SELECT now, m.*, rank() OVER (PARTITION BY now, position_id ORDER BY loaded_at DESC) AS age
    FROM runs JOIN migrated_positions m ON now OR loaded_at < TIMESTAMP '2026-05-01' WHERE position_id IS NOT NULL
),
target AS (
    SELECT now, position_id, count(DISTINCT row_text) AS n_versions, min(row_text) AS row_text
    FROM (SELECT *, CAST((ACCT_ID, line_no, instrument, quantity, market_value + 0.0, currency, as_of, status, memo) AS text) AS row_text FROM seen WHERE age = 1)
    GROUP BY ALL
),
source AS (
    SELECT position_id, CAST((ACCT_ID, line_no, instrument, quantity, market_value + 0.0, currency, as_of, status, memo) AS text) AS row_text
    FROM legacy_positions
),
judged AS (
    SELECT k.position_id, r.now, CASE
        WHEN t.position_id IS NULL AND s.position_id IS NULL THEN NULL WHEN t.position_id IS NULL THEN 'missing'
        WHEN s.position_id IS NULL THEN 'extra' WHEN n_versions > 1 THEN 'conflict'
        WHEN s.row_text = t.row_text THEN 'ok' ELSE 'mismatch' END AS verdict
    FROM (SELECT DISTINCT position_id FROM migrated_positions WHERE loaded_at >= TIMESTAMP '2026-05-01' AND position_id IS NOT NULL) k
    CROSS JOIN runs r LEFT JOIN target t ON t.position_id = k.position_id AND t.now = r.now
    LEFT JOIN source s ON s.position_id = k.position_id
)
SELECT position_id, max(verdict) FILTER (NOT now) AS verdict_before, max(verdict) FILTER (now) AS verdict_now
FROM judged GROUP BY position_id
"""

LATE_POSITIONS_SQL = """
SELECT position_id, ACCT_ID, as_of + INTERVAL 45 DAY AS due_at FROM legacy_positions s
WHERE position_id NOT IN (
    SELECT m.position_id FROM migrated_positions m JOIN legacy_positions p USING (position_id)
    WHERE m.loaded_at <= p.as_of + INTERVAL 45 DAY
)
"""

_SHARED_POSITION = ("ACCT_ID", "line_no", "instrument", "quantity", "market_value", "currency", "as_of", "status", "memo")

POSITION_HOTSPOTS_SQL = f"""
WITH once AS (SELECT position_id FROM migrated_positions WHERE position_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
pairs AS (
    SELECT s.ACCT_ID, s.currency, s.instrument, s.status, t.load_batch,
        NOT ({" AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in _SHARED_POSITION)}) AS bad
    FROM legacy_positions s JOIN once USING (position_id) JOIN migrated_positions t USING (position_id)
),
cells AS (
    SELECT ACCT_ID, currency, instrument, status, load_batch, count(*) AS n_checked, count(*) FILTER (bad) AS n_mismatched,
        GROUPING(ACCT_ID) AS g1, GROUPING(currency) AS g2, GROUPING(instrument) AS g3, GROUPING(load_batch) AS g4, GROUPING(status) AS g5
    FROM pairs GROUP BY CUBE (ACCT_ID, currency, instrument, status, load_batch)
),
hot AS (
    SELECT * FROM cells WHERE n_mismatched >= 5 AND g1 + g2 + g3 + g4 + g5 < 5
        AND n_mismatched * (SELECT count(*) FROM pairs) >= 3 * n_checked * (SELECT count(*) FILTER (bad) FROM pairs)
)
SELECT concat_ws(',', CASE g1 WHEN 0 THEN 'ACCT_ID' END, CASE g2 WHEN 0 THEN 'currency' END, CASE g3 WHEN 0 THEN 'instrument' END,
    CASE g4 WHEN 0 THEN 'load_batch' END, CASE g5 WHEN 0 THEN 'status' END) AS fixed_columns,
    ACCT_ID, currency, instrument, status, load_batch, n_checked, n_mismatched
FROM hot h WHERE NOT EXISTS (
    SELECT 1 FROM hot w WHERE w.g1 + w.g2 + w.g3 + w.g4 + w.g5 > h.g1 + h.g2 + h.g3 + h.g4 + h.g5
        AND (w.g1 = 1 OR h.g1 = 0 AND w.ACCT_ID IS NOT DISTINCT FROM h.ACCT_ID)
        AND (w.g2 = 1 OR h.g2 = 0 AND w.currency IS NOT DISTINCT FROM h.currency)
        AND (w.g3 = 1 OR h.g3 = 0 AND w.instrument IS NOT DISTINCT FROM h.instrument)
        AND (w.g4 = 1 OR h.g4 = 0 AND w.load_batch IS NOT DISTINCT FROM h.load_batch)
        AND (w.g5 = 1 OR h.g5 = 0 AND w.status IS NOT DISTINCT FROM h.status)
)
"""

AUDIT_SAMPLE_SQL = """
WITH weighed AS (
    SELECT *, CASE WHEN abs(market_value) < 1e15 AND NOT isnan(market_value)
        THEN CAST(round(CAST(CAST(abs(market_value) AS text) AS DECIMAL(38,20)), 2) * 100 AS HUGEINT) ELSE 0 END AS w
    FROM legacy_positions
),
placed AS (
    SELECT *, sum(w) OVER (PARTITION BY currency ORDER BY position_id) AS e, sum(w) OVER (PARTITION BY currency) AS total FROM weighed
),
drawn AS (
    SELECT *, (SELECT count(*) FROM range(100) k(i) WHERE (2 * i + 1) * total > 200 * (e - w) AND (2 * i + 1) * total <= 200 * e) AS n_points
    FROM placed WHERE w > 0
),
held AS (
    SELECT position_id, count(*) AS n, any_value(quantity) AS q, any_value(market_value) AS v, any_value(currency) AS c
    FROM migrated_positions GROUP BY position_id
)
SELECT d.currency, d.position_id, n_points, CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'duplicate'
    WHEN quantity IS DISTINCT FROM q OR market_value IS DISTINCT FROM v OR currency IS DISTINCT FROM c THEN 'changed' ELSE 'ok' END AS outcome
FROM drawn d LEFT JOIN held h USING (position_id) WHERE n_points > 0
"""

QUERIES: dict[str, str] = {
    "load_pair": ACCOUNT_SIDE_STATS_SQL,
    "co_partition": POSITION_SIDE_STATS_SQL,
    "rule_input_rows": RULE_INPUT_ROWS_SQL,
    "reconcile_keys": RECONCILE_ACCOUNT_KEYS_SQL,
    "reconcile_position_keys": RECONCILE_POSITION_KEYS_SQL,
    "reconcile_line_keys": RECONCILE_LINE_KEYS_SQL,
    "key_violations": ACCOUNT_KEY_VIOLATIONS_SQL,
    "key_status_counts": KEY_STATUS_COUNTS_SQL,
    "first_key_violation": FIRST_ACCOUNT_KEY_VIOLATION_SQL,
    "lineitem_duplicate_keys": DUPLICATE_LINE_ITEM_KEYS_SQL,
    "pair_rows": PAIR_POSITION_VALUES_SQL,
    "sample_pairs": SAMPLE_POSITION_PAIRS_SQL,
    "match_scalar": MATCH_POSITION_COLUMNS_SQL,
    "match_scalar_compat": LEGACY_POSITION_COLUMN_VERDICTS_SQL,
    "match_account_scalars": MATCH_ACCOUNT_SCALARS_SQL,
    "match_array": MATCH_ACCOUNT_TAGS_SQL,
    "match_struct": MATCH_ACCOUNT_PROFILES_SQL,
    "match_struct_array": MATCH_ACCOUNT_HOUSING_SQL,
    "match_array_compat": LEGACY_TAGS_VERDICTS_SQL,
    "match_struct_compat": LEGACY_PROFILE_VERDICTS_SQL,
    "match_struct_array_compat": LEGACY_HOUSING_VERDICTS_SQL,
    "row_mismatches": ACCOUNT_ROW_MISMATCHES_SQL,
    "position_row_mismatches": POSITION_ROW_MISMATCHES_SQL,
    "column_mismatch_counts": COLUMN_MISMATCH_COUNTS_SQL,
    "one_sided_null_counts": ONE_SIDED_NULL_COUNTS_SQL,
    "empty_vs_null_arrays": ACCOUNT_ARRAY_NULL_SWAPS_SQL,
    "first_content_violation": FIRST_POSITION_MISMATCH_SQL,
    "content_mismatches_by_batch": POSITION_MISMATCHES_BY_LOAD_BATCH_SQL,
    "has_items": ACCOUNT_HAS_ASSETS_SQL,
    "has_qualifying": ACCOUNT_HAS_QUALIFYING_SQL,
    "classify_rows": ACCOUNT_RULE_CASES_SQL,
    "qualifying_element_counts": QUALIFYING_INCOME_COUNTS_SQL,
    "filter_qualifying": QUALIFYING_INCOME_RECORDS_SQL,
    "remap_elements": INCOME_AS_ASSET_RECORDS_SQL,
    "check_migration": CHECK_ACCOUNT_MIGRATION_SQL,
    "check_carried": CHECK_CARRIED_ASSETS_SQL,
    "check_derived": CHECK_DERIVED_ASSETS_SQL,
    "check_empty": CHECK_EMPTY_ASSETS_SQL,
    "rule_verdicts": ACCOUNT_RULE_VERDICTS_SQL,
    "first_violation": FIRST_RULE_VIOLATION_SQL,
    "rule_failures_by_batch": RULE_FAILURES_BY_LOAD_BATCH_SQL,
    "unchecked_rule_rows": UNKNOWN_QUALIFICATION_ROWS_SQL,
    "assets_diff": ASSETS_RECORD_DIFF_SQL,
    "validate_account_migration": VALIDATE_ACCOUNTS_SQL,
    "validate_account_migration_all_stages": VALIDATE_ACCOUNTS_ALL_STAGES_SQL,
    "validate_position_migration": VALIDATE_POSITIONS_SQL,
    "validate_positions_by_line_key": VALIDATE_POSITIONS_BY_LINE_KEY_SQL,
    "validate_table_pairs": VALIDATE_TABLE_PAIRS_SQL,
    "validate_position_migration_compat": LEGACY_POSITION_VERDICTS_SQL,
    "export_account_violations": ACCOUNT_VIOLATIONS_SQL,
    "stream_position_key_reconcile": RECONCILE_POSITION_KEYS_SQL,
    "stream_account_rule_verdicts": ACCOUNT_RULE_VERDICTS_SQL,
    "key_status_by_load_batch": KEY_STATUS_BY_LOAD_BATCH_SQL,
    "duplicate_key_kinds": DUPLICATE_KEY_KINDS_SQL,
    "canonical_json": HOUSING_TEXTS_SQL,
    "string_drift_kinds": STRING_DRIFT_KINDS_SQL,
    "numeric_drift_kinds": NUMERIC_DRIFT_KINDS_SQL,
    "validate_positions_latest_delivery": VALIDATE_POSITIONS_LATEST_DELIVERY_SQL,
    "validate_account_migration_after_key_repair": VALIDATE_SINGLE_ACCOUNTS_SQL,
    "repair_migrated_accounts": REPAIR_ACCOUNTS_SQL,
    "account_rerun_progress": COMPARE_RUNS_SQL,
    "accounts_missing_for_positions": ACCOUNTS_MISSING_FOR_POSITIONS_SQL,
    "unmatched_position_origins": UNMATCHED_POSITION_ORIGINS_SQL,
    "instrument_control_totals": INSTRUMENT_TOTALS_SQL,
    "position_key_candidates": POSITION_KEY_CANDIDATES_SQL,
    "revalidate_changed_keys": CHANGED_POSITIONS_SQL,
    "late_position_alerts": LATE_POSITIONS_SQL,
    "mismatch_hotspots": POSITION_HOTSPOTS_SQL,
    "value_weighted_audit_sample": AUDIT_SAMPLE_SQL,
}
