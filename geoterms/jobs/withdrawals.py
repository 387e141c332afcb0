"""Apply delete notices to a post table.

Applied notices are kept as tombstones, so no later job can reinsert a withdrawn post, even if the table is rewritten
to another location. The post is removed from the current version immediately. Its text remains in the table's
``_retired`` and older ``v...`` folders, and in any change log, until the table's owner purges them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoterms.operators.joins import lookup_join
from geoterms.session import materialize
from geoterms.sources.post_table import (
    write_attachments,
    post_table,
    read_posts_from_files,
    replace_files,
)
from geoterms.sources.records import (
    DELETE_NOTICES,
    WITHDRAWN_POSTS,
    build_withdrawal_records,
    exclude_ids,
)
from geoterms.sources.schemas import conform
from geoterms.sources.table import FILE_COLUMN, Attachments, Table, list_input_files

_log = logging.getLogger(__name__)


def withdraw_posts(
    notices: DataFrame, table_path: str, *, name: str | None = None
) -> bool:
    """Delete every post whose ``id`` matches a notice and exclude it from future loads. Null ids are ignored.

    The deletes and the notices are committed in one write, and the table need not exist yet. A batch with a ``name``
    is applied only once. Return whether this call applied it.
    """
    table = post_table(notices.sparkSession, table_path)
    with table.turn:
        if table.has_load(name):
            return False
        notice_schema = StructType.fromDDL("file_name STRING, id BIGINT")
        notices = materialize(
            conform(notices, notice_schema)
            .select(*notice_schema.names)
            .filter(F.isnotnull("id"))
        )
        if not delete_withdrawn_posts(
            table, notices, name=name, attachments={DELETE_NOTICES: notices}
        ):
            write_attachments(
                table,
                {
                    DELETE_NOTICES: notices,
                    WITHDRAWN_POSTS: build_withdrawal_records(notices.limit(0)),
                },
                name=name,
            )
    return True


def delete_withdrawn_posts(
    table: Table,
    notices: DataFrame,
    *,
    name: str | None = None,
    attachments: Attachments | None = None,
) -> bool:
    """Delete posts matching ``notices`` by rewriting their files. Return False without writing if none match."""
    if not table.exists() or "id" not in table.current().schema.names:
        return False
    ids = materialize(notices.select("id").distinct())

    def filter_withdrawn(posts: DataFrame) -> DataFrame:
        return lookup_join(posts, ids, "id", "left_semi")

    withdrawn_df = materialize(
        build_withdrawal_records(
            filter_withdrawn(table.read(with_file=True)), FILE_COLUMN
        )
    )
    if files := list_input_files(withdrawn_df):
        posts = read_posts_from_files(table, files)
        records = {WITHDRAWN_POSTS: withdrawn_df.drop(FILE_COLUMN)}
        row_sets = {
            "unchanged": exclude_ids(posts, ids),
            "outdated": filter_withdrawn(posts),
        }
        replace_files(
            table,
            files,
            **row_sets,
            name=name,
            attachments={**records, **(attachments or {})},
        )
    return bool(files)


def withdrawn_posts(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the ``file_name`` and ``id`` of every post deleted or excluded from a load, including duplicates."""
    return (
        post_table(spark, table_path)
        .attachment(WITHDRAWN_POSTS)
        .select("file_name", "id")
    )


def get_unmatched_notices(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the ``file_name`` and ``id`` of delete notices that have not matched any post yet."""
    notices = post_table(spark, table_path).attachment(DELETE_NOTICES)
    return exclude_ids(
        notices, withdrawn_posts(spark, table_path).select("id").distinct()
    )


def log_outcome(spark: SparkSession, table_path: str) -> None:
    if post_table(spark, table_path).has_attachment(DELETE_NOTICES):
        removed = withdrawn_posts(spark, table_path).count()
        unmatched = get_unmatched_notices(spark, table_path).count()
        _log.info(
            "%s: %d posts were withdrawn, and %d delete notices match no post",
            table_path,
            removed,
            unmatched,
        )
