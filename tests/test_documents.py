"""Tests for search document export and reconciliation."""

import json
import math
from collections import Counter
from datetime import date, timedelta

from rooftree.plans.documents import DAY_COLUMNS, ID_COLUMNS, DocumentStore
from rooftree.plans.jobs import export_search_documents
from rooftree.quality.documents import reconcile_exports
from rooftree.schemas import FACT_TABLE, TABLES
from tests.comparison import get_file_mtimes
from tests.odd_tables import DAY, NEXT_DAY, create_star_schema, write_tables

DAYS = [DAY + timedelta(days=offset) for offset in range(4)]


def to_json_value(value):
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value.isoformat() if isinstance(value, date) else value


def test_document_contains_exactly_the_non_null_columns_of_source_row(
    spark, odd, odd_dir, unusual_session
):
    expected = Counter()
    for table, day_column in DAY_COLUMNS.items():
        for row in (row for row in odd[table] if row.get(day_column)):
            fields = {
                name: to_json_value(row[name])
                for name in sorted(TABLES[table].names)
                if row[name] is not None
            }
            expected[
                table,
                row[day_column],
                row[ID_COLUMNS[table]],
                ",".join(fields),
                json.dumps(fields),
            ] += 1
    exported_rows = export_search_documents(spark, odd_dir).collect()
    assert (
        Counter(
            (*row[:-1], json.dumps(json.loads(row.document), sort_keys=True))
            for row in exported_rows
        )
        == expected
    )


def test_export_accepts_day_or_range_and_preserves_other_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {FACT_TABLE: [{"insert_date": day} for day in DAYS]}
    )
    target_dir = tmp_path / "documents"
    exported_df = export_search_documents(
        spark, data_dir, str(target_dir), day=DAY, through=DAYS[2]
    )
    assert sorted(row.ds for row in exported_df.collect()) == DAYS[:3]

    mtimes_before = get_file_mtimes(target_dir / FACT_TABLE / f"ds={DAY}")
    assert (
        export_search_documents(spark, data_dir, str(target_dir), day=NEXT_DAY).count()
        == 1
    )
    assert DocumentStore(spark, str(target_dir)).read(FACT_TABLE).count() == 3
    assert get_file_mtimes(target_dir / FACT_TABLE / f"ds={DAY}") == mtimes_before
    assert {table_dir.name for table_dir in target_dir.iterdir()} == set(DAY_COLUMNS)


def test_reconciliation_detects_partitions_changed_since_export(spark, tmp_path):
    def make_star(*property_ids):
        return create_star_schema(
            spark,
            facts=[
                {"insert_date": d, "property_id": i}
                for d, i in zip(DAYS, property_ids)
                if i
            ],
        )

    store = DocumentStore(spark, str(tmp_path))
    store.export(make_star(1, 2, 3, None))
    results = reconcile_exports(make_star(1, 9, None, 4), store).orderBy("ds").collect()
    assert [row.verdict for row in results] == [
        "current",
        "stale",
        "orphaned",
        "missing",
    ]


def test_full_export_removes_orphaned_partitions(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    for days in (DAYS, DAYS[:1]):
        store.export(
            create_star_schema(spark, facts=[{"insert_date": day} for day in days])
        )
    assert [row.ds for row in store.inventory().collect()] == DAYS[:1]
