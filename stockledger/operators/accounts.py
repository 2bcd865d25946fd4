"""Accounts and roles: role lookups, email-linked admin rights, account
linking and merging, role changes, access decisions and user deletion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import HOUR_MICROS, Order, newest, text_span, with_position
from .integrity import ROLES

ADMIN_ROLES = ("admin", "super_admin")
OWNED_TABLES = ("products", "history", "categories", "locations", "user_roles")
READABLE_TABLES = ("products", "history", "categories", "locations", "user_roles")
WRITE_OPERATIONS = ("INSERT", "UPDATE", "DELETE")


def user_role_lookup(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Each account's own role and the client's flag (role exactly admin)."""
    roles = user_roles.select(F.col("user_id"), "role")
    return (users.select(F.col("id").alias("user_id")).join(roles, "user_id", "left")
            .select("user_id", "role", F.coalesce(F.col("role") == "admin", F.lit(False)).alias("is_admin")))


USER_ROLE_LOOKUP_SQL = """
SELECT u.id AS user_id, r.role, coalesce(r.role = 'admin', false) AS is_admin
FROM users u LEFT JOIN user_roles r ON r.user_id = u.id
"""


def privileged_emails(users: DataFrame, user_roles: DataFrame,
                      roles: Sequence[str] = ADMIN_ROLES) -> DataFrame:
    """Distinct non-NULL emails held by some account with one of ``roles``."""
    holders = user_roles.filter(F.col("role").isin(*roles)).select(F.col("user_id").alias("id"))
    return (users.filter(F.col("email").isNotNull()).join(holders, "id", "left_semi")
            .select("email").distinct())


def effective_admins(users: DataFrame, user_roles: DataFrame,
                     roles: Sequence[str] = ADMIN_ROLES) -> DataFrame:
    """Per account: own role and admin rights through any account with the same email."""
    marked = privileged_emails(users, user_roles, roles).withColumn("_priv", F.lit(True))
    own = user_roles.select(F.col("user_id"), F.col("role").alias("own_role"))
    return (users.select(F.col("id").alias("user_id"), "email")
            .join(own, "user_id", "left").join(marked, "email", "left")
            .select("user_id", "email", "own_role", F.coalesce("_priv", F.lit(False)).alias("is_admin")))


EFFECTIVE_ADMINS_SQL = """
WITH e AS (SELECT DISTINCT u.email FROM users u JOIN user_roles r ON r.user_id = u.id
           WHERE r.role IN ('admin', 'super_admin') AND u.email IS NOT NULL)
SELECT u.id AS user_id, u.email, r.role AS own_role, e.email IS NOT NULL AS is_admin
FROM users u LEFT JOIN user_roles r ON r.user_id = u.id LEFT JOIN e ON e.email = u.email
"""


def list_admins(user_roles: DataFrame, users: DataFrame, roles: Sequence[str] = ADMIN_ROLES) -> DataFrame:
    rows = (user_roles.filter(F.col("role").isin(*roles))
            .join(users.select(F.col("id").alias("user_id"), "email"), "user_id", "inner")
            .select("user_id", "role", "email", "created_at"))
    order = Order([F.col("created_at").desc_nulls_last(), F.col("user_id")],
                  [newest(F.col("created_at"), HOUR_MICROS)], [newest(F.col("created_at")), text_span(F.col("user_id"))])
    return with_position(rows, order).select(
        "pos", "user_id", "role", "email", "created_at")


LIST_ADMINS_SQL = """
SELECT row_number() OVER (ORDER BY r.created_at DESC NULLS LAST, r.user_id) AS pos, r.user_id, r.role,
       u.email, r.created_at
FROM user_roles r JOIN users u ON u.id = r.user_id WHERE r.role IN ('admin', 'super_admin')
"""


def list_roles(user_roles: DataFrame) -> DataFrame:
    order = Order([F.col("role"), F.col("user_id")], [F.coalesce("role", F.lit(""))], [text_span(F.col("user_id"))])
    return with_position(user_roles, order).select(
        "pos", "user_id", "role", "created_at", "updated_at")


LIST_ROLES_SQL = """
SELECT row_number() OVER (ORDER BY role COLLATE "binary", user_id COLLATE "binary") AS pos, user_id, role,
       created_at, updated_at FROM user_roles
"""


def canonical_accounts(users: DataFrame) -> DataFrame:
    """Each account mapped to the oldest account with exactly its email.

    The oldest per email is a min over (created_at NULL last, created_at, id),
    a partial aggregation, so a very common email does not land in one task.
    """
    oldest = (users.filter(F.col("email").isNotNull())
              .groupBy("email")
              .agg(F.min(F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at").alias("t"),
                                  F.col("id").alias("i"))).alias("_first"))
              .select("email", F.col("_first.i").alias("_canonical")))
    return (users.select(F.col("id").alias("user_id"), "email").join(oldest, "email", "left")
            .select("user_id", "email", F.coalesce("_canonical", "user_id").alias("canonical_id")))


CANONICAL_ACCOUNTS_SQL = """
SELECT id AS user_id, email,
       CASE WHEN email IS NULL THEN id
            ELSE first_value(id) OVER (PARTITION BY email ORDER BY created_at ASC NULLS LAST, id) END AS canonical_id
FROM users
"""


def provider_of(meta: Column) -> Column:
    """Top-level ``provider`` of a JSON object text when it is a string, else NULL."""
    parsed = F.try_parse_json(meta)
    value = F.try_variant_get(parsed, "$.provider", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(parsed, "$.provider", "string"))


def accounts_by_email(users: DataFrame) -> DataFrame:
    """Accounts whose exact email is shared by two or more accounts, with their provider."""
    shared = (users.filter(F.col("email").isNotNull()).groupBy("email").count()
              .filter("count > 1").select("email"))
    return users.join(shared, "email", "left_semi").select(
        "id", "email", provider_of(F.col("raw_user_meta_data")).alias("provider"), "created_at")


def merge_plan(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Per non-canonical account: its canonical account and merged or conflict.

    A group where two or more accounts hold a role row is a conflict and is
    left as it is.
    """
    canon = canonical_accounts(users).filter(F.col("email").isNotNull())
    with_role = canon.join(user_roles.select("user_id").withColumn("_has_role", F.lit(1)), "user_id", "left")
    conflicts = (with_role.groupBy("email").agg(F.sum(F.coalesce("_has_role", F.lit(0))).alias("_roles"))
                 .select("email", (F.col("_roles") >= 2).alias("_conflict")))
    return (canon.filter(F.col("user_id") != F.col("canonical_id")).join(conflicts, "email", "left")
            .select(F.col("user_id").alias("account_id"), "email", "canonical_id",
                    F.when(F.col("_conflict"), "conflict").otherwise("merged").alias("status")))


MERGE_ACCOUNTS_SQL = f"""
WITH c AS ({CANONICAL_ACCOUNTS_SQL}),
g AS (SELECT c.email, count(r.user_id) >= 2 AS conflict FROM c LEFT JOIN user_roles r ON r.user_id = c.user_id
      WHERE c.email IS NOT NULL GROUP BY c.email)
SELECT c.user_id AS account_id, c.email, c.canonical_id,
       CASE WHEN g.conflict THEN 'conflict' ELSE 'merged' END AS status
FROM c JOIN g ON g.email = c.email WHERE c.user_id <> c.canonical_id
"""


def relink_owner(table: DataFrame, plan: DataFrame, column: str = "user_id") -> DataFrame:
    """Rewrite ``column`` from merged accounts to their canonical account."""
    moves = plan.filter(F.col("status") == "merged").select(
        F.col("account_id").alias("_from"), F.col("canonical_id").alias("_to"))
    joined = table.join(moves, F.col(column) == F.col("_from"), "left")
    return joined.select(*[F.coalesce("_to", column).alias(c) if c == column else F.col(c)
                           for c in table.columns])


def merged_tables(tables: dict[str, DataFrame], plan: DataFrame) -> dict[str, DataFrame]:
    """The five owned tables with user_id moved onto canonical accounts."""
    return {name: relink_owner(tables[name], plan) for name in OWNED_TABLES}


def relink_incoming_rows(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Incoming rows reassigned to the oldest account sharing the actor's email."""
    canon = canonical_accounts(users).select(F.col("user_id").alias("_uid"), "canonical_id")
    req = requests.dropDuplicates(["seq"]).select("seq", "user_id")
    return (req.join(canon, F.col("user_id") == F.col("_uid"), "left")
            .select("seq", "user_id", F.coalesce("canonical_id", "user_id").alias("linked_user_id")))


RELINK_INCOMING_ROWS_SQL = f"""
WITH c AS ({CANONICAL_ACCOUNTS_SQL})
SELECT DISTINCT a.seq, a.user_id, coalesce(c.canonical_id, a.user_id) AS linked_user_id
FROM adjustments a LEFT JOIN c ON c.user_id = a.user_id
"""


def _latest_valid_change(role_changes: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    valid = role_changes.filter(F.col("role").isin(*ROLES))
    if extra is not None:
        valid = valid.join(extra, "user_id", "left_semi")
    return (valid.groupBy("user_id")
            .agg(F.max_by(F.struct("role", "requested_at"), "seq").alias("_w"))
            .select("user_id", F.col("_w.role").alias("_role"), F.col("_w.requested_at").alias("_at")))


def upsert_roles(user_roles: DataFrame, role_changes: DataFrame, users: DataFrame) -> DataFrame:
    """Insert or replace roles; the last valid change per account wins."""
    latest = _latest_valid_change(role_changes, users.select(F.col("id").alias("user_id")))
    joined = user_roles.withColumn("_kept", F.lit(True)).join(latest, "user_id", "full_outer")
    hit = F.col("_role").isNotNull()
    created = F.when(F.col("_kept"), F.col("created_at")).otherwise(F.col("_at"))
    return joined.select(
        "user_id", F.when(hit, F.col("_role")).otherwise(F.col("role")).alias("role"),
        created.alias("created_at"),
        F.when(hit, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"))


UPSERT_ROLES_SQL = """
WITH l AS (
  SELECT user_id, arg_max(role, seq) AS role, arg_max(requested_at, seq) AS at FROM role_changes
  WHERE role IN ('admin', 'user', 'super_admin') AND user_id IN (SELECT id FROM users) GROUP BY user_id)
SELECT coalesce(r.user_id, l.user_id) AS user_id, coalesce(l.role, r.role) AS role,
       CASE WHEN r.user_id IS NOT NULL THEN r.created_at ELSE l.at END AS created_at, CASE WHEN l.user_id IS NOT NULL THEN l.at ELSE r.updated_at END AS updated_at
FROM user_roles r FULL OUTER JOIN l ON l.user_id = r.user_id
"""


def ignored_role_changes(role_changes: DataFrame, users: DataFrame) -> DataFrame:
    """Changes that upsert_roles ignores, with the reason."""
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    return (role_changes.join(known, "user_id", "left")
            .withColumn("reason", F.when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "invalid_role")
                        .when(F.col("_known").isNull(), "unknown_account"))
            .filter(F.col("reason").isNotNull()).drop("_known"))


def update_roles(user_roles: DataFrame, role_changes: DataFrame) -> DataFrame:
    """Change existing role rows only; never insert."""
    latest = _latest_valid_change(role_changes)
    joined = user_roles.join(latest, "user_id", "left")
    hit = F.col("_role").isNotNull()
    return joined.select("user_id", F.when(hit, F.col("_role")).otherwise(F.col("role")).alias("role"),
                         "created_at", F.when(hit, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"))


UPDATE_ROLES_SQL = """
WITH l AS (
  SELECT user_id, arg_max(role, seq) AS role, arg_max(requested_at, seq) AS at FROM role_changes
  WHERE role IN ('admin', 'user', 'super_admin') GROUP BY user_id)
SELECT r.user_id, coalesce(l.role, r.role) AS role, r.created_at,
       CASE WHEN l.user_id IS NOT NULL THEN l.at ELSE r.updated_at END AS updated_at
FROM user_roles r LEFT JOIN l ON l.user_id = r.user_id
"""


def authorize_changes(requests: DataFrame, users: DataFrame, user_roles: DataFrame,
                      mode: str = "shared") -> DataFrame:
    """Allowed or denied for each requested table access.

    Shared mode (the store's policies): any signed-in actor reads every
    table; inserts, updates and deletes need admin rights (email-linked), and
    ledger rows are never updated or deleted.  Owner mode (the documented
    per-user alternative) limits reads and inserts to rows whose owner is the
    actor; updates and deletes keep the shared rules.
    """
    admins = (effective_admins(users, user_roles).filter("is_admin")
              .select(F.col("user_id"), F.lit(True).alias("_admin")))
    joined = requests.join(admins, "user_id", "left")
    actor = F.col("user_id").isNotNull()
    admin = F.coalesce("_admin", F.lit(False))
    table, op = F.col("table_name"), F.col("operation")
    own_row = actor & F.coalesce(F.col("row_owner") == F.col("user_id"), F.lit(False))
    read_ok = actor if mode == "shared" else own_row
    write_ok = admin if mode == "shared" else own_row
    allowed = (F.when(op == "SELECT", read_ok & table.isin(*READABLE_TABLES))
               .when(table.isin("products", "categories", "locations", "user_roles") & (op == "INSERT"),
                     write_ok)
               .when(table.isin("products", "categories", "locations", "user_roles") & op.isin(*WRITE_OPERATIONS),
                     admin)
               .when((table == "history") & (op == "INSERT"), write_ok)
               .otherwise(F.lit(False)))
    return joined.select("seq", F.coalesce(allowed, F.lit(False)).alias("allowed"))


AUTHORIZE_CHANGES_SQL = f"""
WITH a AS (SELECT user_id FROM ({EFFECTIVE_ADMINS_SQL}) WHERE is_admin)
SELECT q.seq,
  coalesce(CASE WHEN q.operation = 'SELECT' THEN q.user_id IS NOT NULL
                  AND q.table_name IN ('products', 'history', 'categories', 'locations', 'user_roles')
                WHEN q.table_name IN ('products', 'categories', 'locations', 'user_roles')
                  AND q.operation IN ('INSERT', 'UPDATE', 'DELETE') THEN a.user_id IS NOT NULL
                WHEN q.table_name = 'history' AND q.operation = 'INSERT' THEN a.user_id IS NOT NULL
                ELSE false END, false) AS allowed
FROM change_requests q LEFT JOIN a ON a.user_id = q.user_id
"""


def guard_renames(patches: DataFrame, products: DataFrame, user_roles: DataFrame,
                  missing_role_passes: bool = False) -> DataFrame:
    """Refuse renaming patches unless the editor's own role is super_admin.

    An editor without a role row is refused; ``missing_role_passes=True``
    lets such an editor rename, as the store's database trigger does when its
    role check comes back NULL.
    """
    names = products.select("id", F.col("name").alias("_stored"))
    roles = user_roles.select(F.col("user_id"), F.col("role").alias("_role"))
    joined = patches.select("seq", "id", "user_id", "name").join(names, "id", "inner").join(roles, "user_id", "left")
    renames = F.col("name").isNotNull() & ~F.col("name").eqNullSafe(F.col("_stored"))
    super_admin = F.coalesce(F.col("_role") == "super_admin", F.lit(missing_role_passes))
    return joined.select("seq", "id", renames.alias("renames"), (~renames | super_admin).alias("allowed"))


GUARD_RENAMES_SQL = """
SELECT pp.seq, pp.id, pp.name IS NOT NULL AND pp.name IS DISTINCT FROM p.name AS renames,
       NOT (pp.name IS NOT NULL AND pp.name IS DISTINCT FROM p.name) OR coalesce(r.role = 'super_admin', false) AS allowed
FROM product_patches pp JOIN products p ON p.id = pp.id LEFT JOIN user_roles r ON r.user_id = pp.user_id
"""


def oldest_account(users: DataFrame) -> Column:
    """Id of the oldest account (created_at ascending, NULL last, then id), as a scalar subquery."""
    return users.orderBy(F.col("created_at").asc_nulls_last(), F.col("id")).select("id").limit(1).scalar()


def visible_rows(tables: dict[str, DataFrame], actor: str | Column | None) -> DataFrame:
    """Rows of each owned table an actor may read, under shared and owner visibility.

    A NULL actor (nobody signed in) sees nothing in either mode.
    """
    who = F.lit(actor).cast("string")
    out = None
    for name in READABLE_TABLES:
        df = tables[name]
        owner = F.coalesce(F.col("user_id") == who, F.lit(False))
        counts = df.agg(F.count(F.lit(1)).alias("_all"), F.count_if(owner).alias("_own"))
        shared_n = F.when(who.isNotNull(), F.col("_all")).otherwise(F.lit(0).cast("bigint"))
        rows = counts.select(
            F.explode(F.array(
                F.struct(F.lit(name).alias("table_name"), F.lit("shared").alias("mode"),
                         shared_n.cast("bigint").alias("visible")),
                F.struct(F.lit(name).alias("table_name"), F.lit("owner").alias("mode"),
                         F.col("_own").cast("bigint").alias("visible")))).alias("r")).select("r.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def doomed_recent_users(users: DataFrame, days: int = 30) -> DataFrame:
    """Accounts created at most ``days`` days before the newest account."""
    newest = users.agg(F.max("created_at")).scalar()
    return users.filter(F.col("created_at") >= newest - F.expr(f"INTERVAL {days} DAYS")).select("id")


def delete_users(tables: dict[str, DataFrame], doomed: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove accounts and what cascades from them.

    Returns (row counts before and after per table, the six new tables).
    Dimension keys of surviving products that pointed at removed categories
    or locations are cleared.
    """
    gone = doomed.select(F.col("id").alias("_gone")).distinct()

    def drop_owned(df: DataFrame, col: str = "user_id") -> DataFrame:
        return df.join(gone, F.col(col) == F.col("_gone"), "left_anti")

    users = drop_owned(tables["users"], "id")
    roles = drop_owned(tables["user_roles"])
    cats = drop_owned(tables["categories"])
    locs = drop_owned(tables["locations"])
    prods = drop_owned(tables["products"])
    removed_products = tables["products"].join(prods.select("id"), "id", "left_anti").select(
        F.col("id").alias("product_id"))
    hist = drop_owned(tables["history"]).join(removed_products, "product_id", "left_anti")
    removed_cats = tables["categories"].join(cats.select("id"), "id", "left_anti").select(
        F.col("id").alias("_rc"), F.lit(True).alias("_cat_gone"))
    removed_locs = tables["locations"].join(locs.select("id"), "id", "left_anti").select(
        F.col("id").alias("_rl"), F.lit(True).alias("_loc_gone"))
    prods = (prods.join(removed_cats, F.col("category_id") == F.col("_rc"), "left")
             .join(removed_locs, F.col("location_id") == F.col("_rl"), "left"))
    prods = prods.select(*[
        F.when(F.col("_cat_gone"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "category_id"
        else F.when(F.col("_loc_gone"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c == "location_id" else F.col(c) for c in tables["products"].columns])
    after = {"users": users, "user_roles": roles, "categories": cats, "locations": locs,
             "products": prods, "history": hist}
    parts = []
    for name in ("users", "user_roles", "categories", "locations", "products", "history"):
        for phase, df in (("before", tables[name]), ("after", after[name])):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(phase).alias("phase"), "n"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("table_name").agg(
        F.sum(F.when(F.col("phase") == "before", F.col("n"))).cast("bigint").alias("rows_before"),
        F.sum(F.when(F.col("phase") == "after", F.col("n"))).cast("bigint").alias("rows_after"))
    return counts, after


ACCOUNTS_BY_EMAIL_SQL = """
SELECT id, email,
       CASE WHEN json_valid(raw_user_meta_data)
                 AND json_type(raw_user_meta_data, '$.provider') = 'VARCHAR'
            THEN json_extract_string(raw_user_meta_data, '$.provider') END AS provider,
       created_at
FROM users
WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
"""

VISIBLE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'shared' AS mode,
       CASE WHEN (SELECT id FROM users ORDER BY created_at ASC NULLS LAST, id LIMIT 1) IS NULL THEN 0
            ELSE count(*) END::BIGINT AS visible FROM {t}
UNION ALL
SELECT '{t}', 'owner', count(*) FILTER (WHERE user_id = (SELECT id FROM users ORDER BY created_at ASC NULLS LAST, id LIMIT 1))::BIGINT
FROM {t}""" for t in READABLE_TABLES)
