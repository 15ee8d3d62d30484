"""Publish the training table for researchers with emails and serial numbers pseudonymized."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.plans.zones import MACHINE_LEARNING_CURATED
from stridelake.sources.lake import Lake, LakeError, Table
from stridelake.sources.summaries import create_summary_df

PSEUDONYM_KEY = Table("pseudonym_key", "secrets/pseudonym_key")
RELEASE = Table("machine_learning_release", "step_trainer/release")

# Half of a SHA-256 digest, in hexadecimal digits.
_PSEUDONYM_LENGTH = 32

_PSEUDONYM_COLUMNS = {"user_email": "user_id", "serialnumber": "device_id"}


def publish_release(lake: Lake, key: str | None = None) -> DataFrame:
    """Write the pseudonymized training table as ``machine_learning_release`` and return it.

    ``key`` defaults to the lake's stored key, which is generated on first use.
    """
    aligned = lake.read(MACHINE_LEARNING_CURATED.name)
    lake.publish(
        RELEASE, pseudonymize(aligned, _get_or_create_key(lake) if key is None else key)
    )
    return lake.read(RELEASE.name)


def pseudonymize(aligned: DataFrame, key: str) -> DataFrame:
    """Replace each training row's email and serial number with ``user_id`` and ``device_id``.

    The IDs are keyed hashes, so they need no shuffle, are stable across releases with the same key,
    and resist dictionary attacks on emails. The key is passed as a scalar subquery rather than a
    literal to keep it out of query plans and logs.
    """
    if not key:
        raise LakeError("the key for pseudonyms must not be empty")
    key_subquery = create_summary_df(
        aligned.sparkSession, [(key,)], "key string"
    ).scalar()

    def hash_column(column: str) -> Column:
        digest = F.sha2(
            F.concat(
                key_subquery, F.lit(f":{_PSEUDONYM_COLUMNS[column]}:"), F.lower(column)
            ),
            256,
        )
        return F.substring(digest, 1, _PSEUDONYM_LENGTH)

    return aligned.withColumns(
        {name: hash_column(name) for name in _PSEUDONYM_COLUMNS}
    ).withColumnsRenamed(_PSEUDONYM_COLUMNS)


def _get_or_create_key(lake: Lake) -> str:
    if not lake.has(PSEUDONYM_KEY.name):
        new_key = create_summary_df(
            lake.spark, [(secrets.token_hex(32),)], "key string"
        )
        lake.publish(PSEUDONYM_KEY, new_key)
    return lake.read(PSEUDONYM_KEY.name).first().key
