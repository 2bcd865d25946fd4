"""Hand-worked account cases: email-linked admin rights, the client's flag,
rename rights and account merging with role conflicts."""

from __future__ import annotations

import datetime as dt

from stockledger.operators import accounts

T0 = dt.datetime(2025, 1, 1)


def _accounts(spark):
    # Made-up accounts, oldest first: two pairs share an email, one has none.
    users = spark.createDataFrame([
        ("u1", "a@example.com", '{"provider":"email"}', T0),
        ("u2", "a@example.com", '{"provider":"google"}', T0 + dt.timedelta(days=1)),
        ("u3", "b@example.com", '{"provider": 7}', T0 + dt.timedelta(days=2)),
        ("u4", "b@example.com", "not json", T0 + dt.timedelta(days=3)),
        ("u5", None, "{}", T0 + dt.timedelta(days=4)),
    ], "id string, email string, raw_user_meta_data string, created_at timestamp")
    roles = spark.createDataFrame([
        ("u1", "admin", T0, T0), ("u3", "super_admin", T0, T0), ("u4", "user", T0, T0), ("u5", "admin", T0, T0),
    ], "user_id string, role string, created_at timestamp, updated_at timestamp")
    return users, roles


def test_admin_rights_follow_the_email(spark):
    users, roles = _accounts(spark)
    got = {r.user_id: r.is_admin for r in accounts.effective_admins(users, roles).collect()}
    assert got == {"u1": True, "u2": True, "u3": True, "u4": True, "u5": False}
    only_admin = {r.user_id: r.is_admin for r in accounts.effective_admins(users, roles, ("admin",)).collect()}
    assert only_admin == {"u1": True, "u2": True, "u3": False, "u4": False, "u5": False}
    flags = {r.user_id: r.is_admin for r in accounts.user_role_lookup(users, roles).collect()}
    assert flags == {"u1": True, "u2": False, "u3": False, "u4": False, "u5": True}


def test_rename_rights_use_the_own_role(spark):
    users, roles = _accounts(spark)
    products = spark.createDataFrame([(1, "Hammer")], "id long, name string")
    patches = spark.createDataFrame([(10 + i, 1, u, "Mallet") for i, u in enumerate(["u1", "u2", "u3", "u4", "u5"])]
                                    + [(20, 1, "u2", "Hammer"), (21, 1, "u2", None)],
                                    "seq long, id long, user_id string, name string")
    got = {r.seq: (r.renames, r.allowed) for r in accounts.guard_renames(patches, products, roles).collect()}
    assert got == {10: (True, False), 11: (True, False), 12: (True, True), 13: (True, False), 14: (True, False),
                   20: (False, True), 21: (False, True)}
    lenient = {r.seq: r.allowed for r in accounts.guard_renames(patches, products, roles, True).collect()}
    assert lenient[11] is True and lenient[10] is False


def test_merge_moves_only_conflict_free_groups(spark):
    users, roles = _accounts(spark)
    plan = {r.account_id: (r.canonical_id, r.status) for r in accounts.merge_plan(users, roles).collect()}
    assert plan == {"u2": ("u1", "merged"), "u4": ("u3", "conflict")}
    canonical = {r.user_id: r.canonical_id for r in accounts.canonical_accounts(users).collect()}
    assert canonical == {"u1": "u1", "u2": "u1", "u3": "u3", "u4": "u3", "u5": "u5"}
    providers = {r.id: r.provider for r in accounts.accounts_by_email(users).collect()}
    assert providers == {"u1": "email", "u2": "google", "u3": None, "u4": None}
