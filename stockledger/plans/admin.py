"""Jobs over a store folder: edits, integrity checks, accounts and roles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts, changes, cleanup, edits, integrity
from .reads import store

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def patch_products(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return changes.patch_products(s.product_patches, s.products, DEFAULT_AS_OF)


def touch_updated_at(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return changes.touch_updated_at(s.product_patches, s.products, DEFAULT_AS_OF)


def backfill_contact_person(spark: SparkSession, folder: str) -> DataFrame:
    return changes.backfill_contact_person(store(spark, folder).legacy_history)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    tables = {name: s.table(name) for name in integrity.TABLE_RULES}
    return integrity.constraint_violations(tables, s.adjustments)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    tables = {name: s.table(name) for name in
              ("users", "user_roles", "categories", "locations", "products", "history")}
    return integrity.orphan_references(tables)


def user_role_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.user_role_lookup(s.users, s.user_roles)


def effective_admins(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.effective_admins(s.users, s.user_roles)


def list_admins(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.list_admins(s.user_roles, s.users)


def list_roles(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.list_roles(store(spark, folder).user_roles)


def canonical_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.canonical_accounts(store(spark, folder).users)


def accounts_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.accounts_by_email(store(spark, folder).users)


def merge_accounts(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.merge_plan(s.users, s.user_roles)


def relink_incoming_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.relink_incoming_rows(s.adjustments, s.users)


def upsert_roles(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.upsert_roles(s.user_roles, s.role_changes, s.users)


def update_roles(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.update_roles(s.user_roles, s.role_changes)


def authorize_changes(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.authorize_changes(s.change_requests, s.users, s.user_roles)


def guard_renames(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return accounts.guard_renames(s.product_patches, s.products, s.user_roles)


def visible_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    tables = {name: s.table(name) for name in accounts.READABLE_TABLES}
    return accounts.visible_rows(tables, accounts.oldest_account(s.users))


def governed_product_edits(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return edits.governed_product_edits(s.product_patches, s.products, s.users, s.user_roles, s.categories, s.locations)


def merge_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return cleanup.merge_duplicate_products(s.products, s.history)


def migrate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    s = store(spark, folder)
    return cleanup.migrate_ledger(s.legacy_history, s.history, s.users, s.products).selectExpr(
        "id", "reason IS NULL AS accepted", "reason", "user_id", "contact_person")
