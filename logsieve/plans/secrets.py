"""Jobs over stored secrets: the legacy column cipher and its audit.

Key and IV are parameters.  The defaults are the made-up demonstration
values of the legacy format's documentation; real jobs pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.cipher import decrypt_column, encrypt_column, normalise_stored, rotate_column
from logsieve.functions.text import control_trim
from logsieve.operators.components import connected_components
from logsieve.session import run_folder
from logsieve.sinks.tables import saved, write_table
from logsieve.sources.tables import read_table

SECRETS = "account_secrets"
DEMO_KEY = "fixture-key-0001"
DEMO_IV = "fixture-iv-00001"
NEW_DEMO_KEY = "fixture-key-0002"
NEW_DEMO_IV = "fixture-iv-00002"


def encrypt_secret_column(spark: SparkSession, tables_dir: str, key: str = DEMO_KEY,
                          iv: str = DEMO_IV) -> DataFrame:
    """Ciphertext of every plaintext in the legacy format."""
    s = read_table(spark, tables_dir, SECRETS)
    return s.select("field_id", encrypt_column(F.col("plaintext"), key, iv).alias("ciphertext"))


def decrypt_secret_column(spark: SparkSession, tables_dir: str, key: str = DEMO_KEY,
                          iv: str = DEMO_IV) -> DataFrame:
    """Plaintext of every stored ciphertext; null where it cannot be decrypted."""
    s = read_table(spark, tables_dir, SECRETS)
    return s.select("field_id", decrypt_column(F.col("stored_cipher"), key, iv).alias("decrypted"))


def encrypt_decrypt_round_trip(spark: SparkSession, tables_dir: str, key: str = DEMO_KEY,
                               iv: str = DEMO_IV) -> DataFrame:
    """Encrypt, decrypt again and compare with the edge-trimmed plaintext."""
    s = read_table(spark, tables_dir, SECRETS)
    sealed = s.select("field_id", "plaintext",
                      encrypt_column(F.col("plaintext"), key, iv).alias("ciphertext"))
    out = sealed.select("field_id", "ciphertext",
                        decrypt_column(F.col("ciphertext"), key, iv).alias("decrypted"),
                        control_trim(F.col("plaintext")).alias("expected"))
    return out.withColumn("ok", F.when(F.col("expected").isNotNull(),
                                       F.col("decrypted").eqNullSafe(F.col("expected"))))


def rotate_cipher_key(spark: SparkSession, tables_dir: str, old_key: str = DEMO_KEY, old_iv: str = DEMO_IV,
                      new_key: str = NEW_DEMO_KEY, new_iv: str = NEW_DEMO_IV, target: str | None = None) -> DataFrame:
    """Stored ciphertexts under a new key: ``field_id, status, new_cipher``.

    ``status`` is ``rotated``, ``missing`` (null), ``empty`` or ``invalid``.  The
    rows are written below ``target``, one folder per status; ``status=invalid``
    keeps the stored text of values that are no ciphertext.  The job always reads
    the old values and replaces the whole target, so a rerun rotates nothing twice.
    """
    target = target or run_folder(spark, "rotated_secrets")
    stored = F.col("stored_cipher")
    new = rotate_column(stored, old_key, old_iv, new_key, new_iv)
    rows = read_table(spark, tables_dir, SECRETS).select("field_id", "stored_cipher", new.alias("new_cipher"))
    status = (F.when(stored.isNull(), "missing").when(F.col("new_cipher").isNull(), "invalid")
              .when(F.col("new_cipher") == "", "empty").otherwise("rotated"))
    rows = rows.withColumn("status", status).withColumn("stored_cipher", F.when(F.col("status") == "invalid", stored))
    write_table(rows, target, "overwrite", ["status"])
    return (spark.read.schema("field_id bigint, new_cipher string, status string").parquet(target)
            .select("field_id", "status", "new_cipher"))


def accounts_sharing_secrets(secrets: DataFrame) -> DataFrame:
    """Groups of accounts that one leaked secret endangers together: ``account_id, group_id, accounts``.

    ``secrets`` has ``account_id`` and ``secret``.  Accounts with an equal secret
    belong together, and so do accounts connected through others.  ``group_id`` is
    the smallest id of a group and ``accounts`` its size.  Null and empty secrets
    connect nothing; accounts that share none are left out.
    """
    held = (secrets.where(F.col("account_id").isNotNull() & (F.col("secret") != ""))
            .select("account_id", "secret").distinct())
    # Each holder of a secret is linked to its first holder only, so a common secret adds a link an account.
    shared = (held.groupBy("secret").agg(F.min("account_id").alias("first"), F.max("account_id").alias("last"))
              .where("first < last").drop("last"))
    links = held.join(shared, "secret").select(F.col("first").alias("a"), F.col("account_id").alias("b"))
    members = saved(connected_components(links), "account_groups")
    groups = members.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("accounts"))
    return members.join(groups, "root").select(F.col("id").alias("account_id"), "group_id", "accounts")


def equal_ciphertext_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ciphertexts shared by two or more fields: what a fixed IV leaks."""
    s = read_table(spark, tables_dir, SECRETS)
    norm = s.select("field_id", "account_id", normalise_stored(F.col("stored_cipher")).alias("cipher"))
    return (norm.where(F.col("cipher").isNotNull() & (F.col("cipher") != ""))
            .groupBy("cipher").agg(
                F.count(F.lit(1)).alias("n_fields"),
                F.count_distinct("account_id").alias("n_accounts"),
                F.array_sort(F.collect_list("field_id")).alias("field_ids"))
            .where(F.col("n_fields") >= 2))


# Equivalent SQL (DuckDB dialect) of ``equal_ciphertext_groups``; the tests
# run it on DuckDB and compare the rows.
EQUAL_CIPHERTEXT_GROUPS_SQL = r"""
WITH n AS (
  SELECT field_id, account_id,
         regexp_replace(regexp_replace(stored_cipher, '[\r\n]', '', 'g'),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cipher
  FROM account_secrets WHERE stored_cipher IS NOT NULL)
SELECT cipher, count(*) AS n_fields, count(DISTINCT account_id) AS n_accounts,
       list_sort(list(field_id)) AS field_ids
FROM n WHERE cipher <> '' GROUP BY cipher HAVING count(*) >= 2
"""
