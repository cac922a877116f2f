"""Declared schemas, table readers, the CSV reader and sink, and typed loaders."""

from tripcast.sources.tables import (
    AGE_GENDER_BUCKETS_SCHEMA,
    SESSIONS_SCHEMA,
    TEST_USERS_SCHEMA,
    TRAIN_USERS_SCHEMA,
    read_age_gender_buckets,
    read_sessions,
    read_table,
    read_test_users,
    read_train_users,
)

__all__ = [
    "AGE_GENDER_BUCKETS_SCHEMA",
    "SESSIONS_SCHEMA",
    "TEST_USERS_SCHEMA",
    "TRAIN_USERS_SCHEMA",
    "read_age_gender_buckets",
    "read_sessions",
    "read_table",
    "read_test_users",
    "read_train_users",
]
