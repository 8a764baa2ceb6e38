"""Key reconciliation: does every key occur exactly once on each side?

Every operator here starts from :func:`key_profile`, which aggregates the
rows with a non-NULL key to one row per key value with its row count.  The
aggregation is combined on the map side, so a key holding a third of all
rows costs one small row per map task in the shuffle, not a third of the
data in one task.  Both profiles come out hash-partitioned on the key
columns themselves, so the join in :func:`pair_profiles` needs no further
shuffle, whatever the nullability of the key columns on either side.

Rows whose key has a NULL part take a separate branch: they are only
counted (the NULL filter reaches the Parquet scan, whose statistics skip
row groups without NULLs), and all NULL keys form a single ``null_key``
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.types import SchemaMismatch, column, find_field, named, widen

OK, MISSING, EXTRA, DUPLICATE, NULL_KEY = "ok", "missing", "extra", "duplicate", "null_key"
# Statuses in the order they are decided.
KEY_STATUSES = (NULL_KEY, DUPLICATE, MISSING, EXTRA, OK)

KeyLike = str | Sequence[str]

# Columns that stand beside the key columns while both sides are compared; the
# underscores keep them apart from keys of any ordinary name.
SOURCE_ROW, TARGET_ROW = "__source", "__target"
N_ROWS, N_SOURCE, N_TARGET, STATUS = "__n", "__n_source", "__n_target", "__status"


def key_columns(key: KeyLike) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def all_not_null(cols: Sequence[str]) -> Column:
    """True when no key part is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & column(c).isNotNull()
    return cond


def any_null(cols: Sequence[str]) -> Column:
    """True when some key part is NULL: the row belongs to the single NULL key."""
    return ~all_not_null(cols)


def key_types(key: KeyLike, *frames: DataFrame) -> dict[str, T.DataType]:
    """The type each key column is compared in: the common type over all frames.

    Both sides then hash the same values the same way, which keeps their
    aggregations co-partitioned for the join.
    """
    out: dict[str, T.DataType] = {}
    for c in key_columns(key):
        common = None
        for df in frames:
            found = find_field(df.schema, c)
            if found is None:
                raise SchemaMismatch(f"there is no key column {c}")
            common = found.dataType if common is None else widen(common, found.dataType)
            if common is None:
                raise SchemaMismatch(f"key column {c} has incomparable types")
        out[c] = common
    return out


def key_exprs(df: DataFrame, key: KeyLike, types: dict[str, T.DataType] | None) -> list[Column]:
    exprs = []
    for c in key_columns(key):
        col = column(c)
        if types and find_field(df.schema, c).dataType != types[c]:
            col = col.cast(types[c])
        exprs.append(col.alias(c))
    return exprs


def weight(df: DataFrame) -> Column:
    """How many rows of the original table each row stands for: its ``N_ROWS`` after :func:`combined_rows`, else one."""
    return F.col(N_ROWS) if N_ROWS in df.columns else F.lit(1).cast("bigint")


def _row_count(df: DataFrame) -> Column:
    """The aggregate that counts the original rows."""
    return F.sum(N_ROWS) if N_ROWS in df.columns else F.count(F.lit(1))


def combined_rows(df: DataFrame, key: KeyLike, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """The table with one row per key value, which counts the rows it stands for in ``N_ROWS``.

    Rows are combined before they are shuffled, so a key that holds a third of
    all rows stays one small row per map task.  The result serves every check
    that looks only at the rows of unrepeated keys; of a repeated key one row
    is kept, and of a NULL key only the count.
    """
    cols = key_columns(key)
    own = {find_field(df.schema, c).name for c in cols}
    rest = [f.name for f in df.schema.fields if f.name not in own]
    aggs = [_row_count(df).alias(N_ROWS)]
    if rest:
        aggs.append(F.first(F.when(all_not_null(cols), F.struct(*named(rest)))).alias(SOURCE_ROW))
    combined = df.groupBy(*key_exprs(df, key, types)).agg(*aggs)
    return combined.select(*named(cols), N_ROWS, *[F.col(SOURCE_ROW).getField(name).alias(name) for name in rest])


def key_profile(
    df: DataFrame,
    key: KeyLike,
    columns: Sequence[str] = (),
    row_name: str = SOURCE_ROW,
    types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """One row per non-NULL key value: the key columns, ``N_ROWS``, and the first row's ``columns``.

    For a key held by one row, ``row_name`` is that row (as a struct of
    ``columns``); for repeated keys it is one of them, used by nobody.
    """
    cols = key_columns(key)
    aggs = [_row_count(df).alias(N_ROWS)]
    if columns:
        aggs.append(F.first(F.struct(*named(columns))).alias(row_name))
    keyed = df.filter(all_not_null(cols))
    return keyed.groupBy(*key_exprs(keyed, key, types)).agg(*aggs)


def null_key_counts(source: DataFrame, target: DataFrame, key: KeyLike) -> DataFrame:
    """One row with the number of NULL-key rows on each side, or no row when there are none.

    Only the key columns are read, through a NULL filter the scan can use.
    """
    cols = key_columns(key)
    s = source.filter(any_null(cols)).select(weight(source).alias("__s"), F.lit(0).alias("__t"))
    t = target.filter(any_null(cols)).select(F.lit(0).alias("__s"), weight(target).alias("__t"))
    counts = s.unionByName(t).agg(
        F.sum("__s").cast("bigint").alias(N_SOURCE), F.sum("__t").cast("bigint").alias(N_TARGET)
    )
    return counts.filter(F.col(N_SOURCE).isNotNull())


def key_status(n_source: Column, n_target: Column) -> Column:
    """The status of a non-NULL key value from its row counts."""
    return (
        F.when((n_source > 1) | (n_target > 1), F.lit(DUPLICATE))
        .when(n_target == 0, F.lit(MISSING))
        .when(n_source == 0, F.lit(EXTRA))
        .otherwise(F.lit(OK))
    )


def combine_profiles(
    source_profile: DataFrame,
    target_profile: DataFrame,
    key: KeyLike,
    source_row: str | None = None,
    target_row: str | None = None,
) -> DataFrame:
    """Full outer join of two key profiles into key, counts, status and rows.

    The profiles must have the key columns and a count ``N_ROWS``;
    ``source_row`` / ``target_row`` name their row structs, kept as
    ``SOURCE_ROW`` and ``TARGET_ROW``.
    """
    cols = key_columns(key)
    s = source_profile.withColumnRenamed(N_ROWS, N_SOURCE)
    t = target_profile.withColumnRenamed(N_ROWS, N_TARGET)
    if source_row and source_row != SOURCE_ROW:
        s = s.withColumnRenamed(source_row, SOURCE_ROW)
    if target_row and target_row != TARGET_ROW:
        t = t.withColumnRenamed(target_row, TARGET_ROW)
    # Both profiles are already hash-partitioned and sorted on the key
    # columns, so a sort-merge join costs no further shuffle; the hint keeps
    # the planner from broadcasting a profile on a size estimate.
    joined = s.hint("shuffle_merge").join(t, on=cols, how="full")
    n_s = F.coalesce(F.col(N_SOURCE), F.lit(0))
    n_t = F.coalesce(F.col(N_TARGET), F.lit(0))
    out = [*named(cols), n_s.alias(N_SOURCE), n_t.alias(N_TARGET), key_status(n_s, n_t).alias(STATUS)]
    if source_row:
        out.append(F.col(SOURCE_ROW))
    if target_row:
        out.append(F.col(TARGET_ROW))
    return joined.select(*out)


def with_null_key(main: DataFrame, nulls: DataFrame, key: KeyLike) -> DataFrame:
    """``main`` plus the single NULL-key row built from :func:`null_key_counts`."""
    types = {f.name: f.dataType for f in main.schema.fields}
    cols = key_columns(key)
    extra = [
        F.lit(None).cast(types[name]).alias(name)
        for name in main.columns
        if name not in cols and name not in (N_SOURCE, N_TARGET, STATUS)
    ]
    row = nulls.select(
        *[F.lit(None).cast(types[c]).alias(c) for c in cols],
        N_SOURCE,
        N_TARGET,
        F.lit(NULL_KEY).alias(STATUS),
        *extra,
    )
    return main.unionByName(row)


def pair_profiles(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str] = (),
    target_columns: Sequence[str] = (),
) -> DataFrame:
    """Key values of both sides with counts, status and, when asked, each side's row.

    Columns: the key columns, ``N_SOURCE``, ``N_TARGET``, ``STATUS`` and the
    structs ``SOURCE_ROW`` / ``TARGET_ROW`` holding the requested columns (meaningful
    for ``ok`` keys, where each side has exactly one row).  NULL keys form
    one ``null_key`` row, present only when some row has a NULL key.
    """
    types = key_types(key, source, target)
    s = key_profile(source, key, source_columns, SOURCE_ROW, types)
    t = key_profile(target, key, target_columns, TARGET_ROW, types)
    main = combine_profiles(s, t, key, SOURCE_ROW if source_columns else None, TARGET_ROW if target_columns else None)
    return with_null_key(main, null_key_counts(source, target, key), key)


def once_pairs(
    source: DataFrame,
    target: DataFrame,
    key: KeyLike,
    source_columns: Sequence[str],
    target_columns: Sequence[str],
) -> DataFrame:
    """Keys held by exactly one row on each side, with structs ``SOURCE_ROW`` and ``TARGET_ROW``.

    Each profile is filtered to single-row keys before an inner join, so the
    join reads fewer rows than the full reconciliation, and its output keeps
    the hash partitioning on the key columns for later aggregations by key.
    """
    types = key_types(key, source, target)

    def single(df: DataFrame, cols: Sequence[str], row: str) -> DataFrame:
        prof = key_profile(df, key, cols, row, types)
        if not cols:
            prof = prof.withColumn(row, F.struct())
        return prof.filter(F.col(N_ROWS) == 1).drop(N_ROWS)

    left = single(source, source_columns, SOURCE_ROW).hint("shuffle_merge")
    joined = left.join(single(target, target_columns, TARGET_ROW), key_columns(key), "inner")
    return joined.select(*named(key_columns(key)), SOURCE_ROW, TARGET_ROW)


def reconcile_keys(source: DataFrame, target: DataFrame, key: KeyLike) -> DataFrame:
    """Every key value over both sides with its status and row count on each side.

    Status, decided in this order: ``null_key`` for the NULL value,
    ``duplicate`` when a side holds it more than once, ``missing`` when only
    the source holds it, ``extra`` when only the target does, else ``ok``.
    Only key columns are read.
    """
    cols = key_columns(key)
    return pair_profiles(source, target, key).select(
        *named(cols), F.col(STATUS).alias("status"), F.col(N_SOURCE).alias("n_source"), F.col(N_TARGET).alias("n_target")
    )


def key_violations(source: DataFrame, target: DataFrame, key: KeyLike) -> DataFrame:
    """Key values that are not ``ok``; the key stage passes when this is empty."""
    cols = key_columns(key)
    bad = pair_profiles(source, target, key).filter(F.col(STATUS) != OK)
    return bad.select(*named(cols), F.col(STATUS).alias("status"))


def first_key_violation(source: DataFrame, target: DataFrame, key: KeyLike) -> DataFrame:
    """The smallest non-NULL key that is not ``ok`` (the NULL key only when no other fails).

    Planned as a top-1 per partition, not a global sort.
    """
    cols = key_columns(key)
    bad = pair_profiles(source, target, key).filter(F.col(STATUS) != OK)
    first = bad.orderBy(*[c.asc_nulls_last() for c in named(cols)]).limit(1)
    return first.select(
        *named(cols), F.col(STATUS).alias("status"), F.col(N_SOURCE).alias("n_source"), F.col(N_TARGET).alias("n_target")
    )


def key_status_counts(source: DataFrame, target: DataFrame, key: KeyLike) -> DataFrame:
    """How many key values, source rows and target rows fall in each status.

    All five statuses are present, with zeros when empty.  One global
    aggregate over the key profiles; no second shuffle.
    """
    prof = pair_profiles(source, target, key)
    aggs = []
    for st in KEY_STATUSES:
        hit = F.col(STATUS) == st
        aggs += [
            F.count_if(hit).alias(f"{st}__k"),
            F.coalesce(F.sum(F.when(hit, F.col(N_SOURCE))), F.lit(0)).alias(f"{st}__s"),
            F.coalesce(F.sum(F.when(hit, F.col(N_TARGET))), F.lit(0)).alias(f"{st}__t"),
        ]
    wide = prof.agg(*aggs)
    stack = ", ".join(f"'{st}', `{st}__k`, `{st}__s`, `{st}__t`" for st in KEY_STATUSES)
    return wide.selectExpr(
        f"stack({len(KEY_STATUSES)}, {stack}) as (status, n_keys, n_source_rows, n_target_rows)"
    ).select(
        "status",
        F.col("n_keys").cast("bigint"),
        F.col("n_source_rows").cast("bigint"),
        F.col("n_target_rows").cast("bigint"),
    )


def target_status_by_group(source: DataFrame, target: DataFrame, key: KeyLike, group_col: str) -> DataFrame:
    """Target rows per value of a target column (such as a load batch) and key status.

    Shows which loads delivered repeated, unexpected or NULL keys.  Target
    rows are first counted per (key, group) with map-side combining, so a hot
    key becomes one row per group before it is joined with the key statuses.
    """
    cols = key_columns(key)
    types = key_types(key, source, target)
    main = combine_profiles(key_profile(source, key, types=types), key_profile(target, key, types=types), key)
    keyed = target.filter(all_not_null(cols))
    per_group = keyed.groupBy(*key_exprs(keyed, key, types), column(group_col)).agg(F.count(F.lit(1)).alias(N_ROWS))
    known = per_group.join(main.select(*named(cols), STATUS), cols).select(column(group_col), STATUS, N_ROWS)
    keyless = target.filter(any_null(cols)).select(
        column(group_col), F.lit(NULL_KEY).alias(STATUS), F.lit(1).cast("bigint").alias(N_ROWS)
    )
    return (
        known.unionByName(keyless).groupBy(column(group_col), F.col(STATUS).alias("status"))
        .agg(F.sum(N_ROWS).alias("n_rows"))
    )


def latest_rows(df: DataFrame, key: KeyLike, order_col: str) -> DataFrame:
    """Each non-NULL key's latest row by ``order_col``; rows with a NULL key are kept as they are.

    The latest row is the maximum of (``order_col``, row), so ties resolve
    the same way on every run.  It is an aggregation combined on the map
    side, so a key with many deliveries never lands whole in one task.
    """
    cols = df.columns
    keys = key_columns(key)
    latest = df.filter(all_not_null(keys)).groupBy(*named(keys)).agg(
        F.max(F.struct(F.col(order_col).alias("__order"), F.struct(*cols).alias("__row"))).alias("__m")
    )
    return latest.select("__m.__row.*").unionByName(df.filter(any_null(keys)))


def duplicate_keys(df: DataFrame, key: KeyLike) -> DataFrame:
    """Non-NULL key values held by more than one row, with ``n_rows``.

    Rows with a NULL in any key part are left out (the filter reaches the
    Parquet scan); rows count whether or not they are identical.
    """
    cols = key_columns(key)
    return (
        df.filter(all_not_null(cols))
        .groupBy(*named(cols))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def duplicate_key_kinds(df: DataFrame, key: KeyLike, table_name: str) -> DataFrame:
    """For each repeated non-NULL key, whether its rows are exact copies or conflicting versions.

    Two rows are the same version when every column matches in canonical
    form (arrays as multisets, structs by field name, NaN equal to NaN).
    Versions are counted by grouping on (key, canonical row) and then on
    the key; both aggregations combine on the map side, so a hot key of
    copies collapses before the shuffle.
    """
    from parity.functions.normalize import canonical

    cols = key_columns(key)
    rest = [f for f in df.schema.fields if f.name not in cols]
    versioned = df.filter(all_not_null(cols)).select(
        *named(cols), F.struct(*[canonical(F.col(f.name), f.dataType).alias(f.name) for f in rest]).alias("__row")
    )
    per_version = versioned.groupBy(*named(cols), "__row").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_version.groupBy(*named(cols))
        .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            *cols,
            F.col("n_rows").cast("bigint"),
            F.col("n_versions").cast("bigint"),
            F.when(F.col("n_versions") == 1, F.lit("copies")).otherwise(F.lit("conflicting")).alias("kind"),
        )
    )
