"""The streams end at the batch result, whatever the order of arrival and wherever they stop."""

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coverlift.operators.frames import create_summary_df
from coverlift.operators.skew import filter_by_keys
from coverlift.plans import inputs
from coverlift.sources.schemas import parse_schema
from coverlift.streaming import changes, cleaning
from coverlift.streaming.feeds import MIN_BATCHES
from coverlift.streaming.upserts import UpsertTable
from tests.building import make_arrow_table, read_sources, write_sources
from tests.comparing import assert_matches_reference

STREAMED_TABLES = {
    cleaning.stream_clean_clients: ["demographics"],
    cleaning.stream_clean_riders: ["riders"],
    cleaning.stream_life_validation: ["perm", "term", "ntl"],
    cleaning.stream_eligible_cohort: ["demographics"],
    changes.stream_policy_upsert: ["policy_changes"],
    changes.stream_daily_changes: ["policy_changes"],
    changes.stream_reinstatements: ["policy_changes"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_restarted_stream_takes_up_late_and_repeated_rows(
    spark, rough_dir, tmp_path, job
):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    source.mkdir()
    tables = read_sources(rough_dir)
    for name, rows in tables.items():
        random.Random(3).shuffle(rows)
        if name in STREAMED_TABLES[job]:
            (source / f"{name}.parquet").mkdir()
        else:
            pq.write_table(make_arrow_table(name, rows), source / f"{name}.parquet")

    assert job(spark, str(source), output).isEmpty()
    for half in (0, 1):
        for name in STREAMED_TABLES[job]:
            delivery = source / f"{name}.parquet" / f"delivery-{half}.parquet"
            pq.write_table(make_arrow_table(name, tables[name][half::2]), delivery)
            # The second file was written a year before the first, and held up since.
            written = time.time() - half * timedelta(days=365).total_seconds()
            os.utime(delivery, (written, written))
        assert_matches_reference(
            job(spark, str(source), output), job.__name__, str(source)
        )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.stream_clean_riders,
        cleaning.stream_life_validation,
        changes.stream_policy_upsert,
    ],
)
def test_a_restarted_stream_takes_up_what_was_added_to_a_single_file(
    spark, rough_dir, tmp_path, job
):
    tables = {
        name: rows
        for name, rows in read_sources(rough_dir).items()
        if name in STREAMED_TABLES[job]
    }
    for step in (2, 1):
        source = write_sources(
            tmp_path / "source", **{name: rows[::step] for name, rows in tables.items()}
        )
        assert_matches_reference(
            job(spark, source, str(tmp_path / "output")), job.__name__, source
        )


def test_the_product_tables_are_read_again_only_when_their_files_change(
    spark, tmp_path, monkeypatch
):
    held = {"major_product": "VA", "policy_status": "IF", "issue_date": "2020-01-01"}
    clients = [
        held | {"agreement_id": number, "owner_ssn": f"owner {number}"}
        for number in (1, 2)
    ]
    source = write_sources(
        tmp_path / "source", demographics=clients[:1], va=[{"agreement_id": 1}]
    )
    assert cleaning.stream_eligible_cohort(spark, source, str(tmp_path)).count() == 1
    with monkeypatch.context() as patch:
        patch.delattr(inputs, "recognised_agreements")
        assert (
            cleaning.stream_eligible_cohort(spark, source, str(tmp_path)).count() == 1
        )
    write_sources(
        tmp_path / "source",
        demographics=clients,
        va=[{"agreement_id": 1}, {"agreement_id": 2}],
    )
    assert cleaning.stream_eligible_cohort(spark, source, str(tmp_path)).count() == 2


def test_a_few_keys_read_only_part_of_a_sorted_table(spark, tmp_path, as_if_large):
    rows = spark.range(80_000).selectExpr("xxhash64(id) AS key")
    table = UpsertTable(spark, str(tmp_path), rows.schema, ["key"], sorted_by=["key"])
    table.upsert(rows, 0)
    wanted = filter_by_keys(table.log(), rows.limit(2), "key")
    assert len(wanted.collect()) == 2
    scan = wanted._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000


def test_a_policy_with_nearly_all_changes_gets_each_of_its_pairs_once(spark, tmp_path):
    def change(number, status, after):
        moment = datetime(2024, 1, 20) + after
        times = {"changed_at": moment, "received_at": moment}
        return times | {
            "change_id": number,
            "op": "U",
            "agreement_id": 1,
            "owner_ssn": "busy",
            "policy_status": status,
        }

    second = timedelta(seconds=1)
    window = timedelta(hours=720)
    returns = [change(number, "IF", number * second) for number in range(9000)]
    lapses = [
        change(-1, "LP", 0 * second),
        change(-2, "LP", 99 * second - window),
        change(-3, "LP", window),
    ]
    source = write_sources(tmp_path / "source", policy_changes=returns + lapses * 2)
    pairs = changes.stream_reinstatements(spark, source, str(tmp_path))
    assert dict(pairs.groupBy("lapse_change_id").count().collect()) == {
        -1: 8999,
        -2: 100,
    }
    assert spark.read.parquet(*pairs.inputFiles()).count() == 9099


@pytest.mark.parametrize(
    "job",
    [
        cleaning.stream_eligible_cohort,
        changes.stream_daily_changes,
        changes.stream_reinstatements,
    ],
)
def test_a_batch_saved_just_before_a_crash_is_not_doubled(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    upsert = UpsertTable.upsert

    def crash_after_saving(table, rows, batch, **options):
        saved = upsert(table, rows, batch, **options)
        if batch == 1:
            raise InterruptedError
        return saved

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", crash_after_saving)
        job(spark, tiny_dir, str(tmp_path))

    assert_matches_reference(
        job(spark, tiny_dir, str(tmp_path)), job.__name__, tiny_dir
    )
    assert len(list(Path(tmp_path, "progress").rglob("commits/[0-9]*"))) >= MIN_BATCHES
    assert not spark.streams.active


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_an_empty_stream_gives_an_empty_table(spark, empty_dir, job):
    assert_matches_reference(job(spark, empty_dir), job.__name__, empty_dir)


def test_upserts_equal_a_dictionary_through_deletes_repeats_and_compaction(
    spark, tmp_path
):
    columns = "key int, value int"
    table = UpsertTable(
        spark, str(tmp_path), parse_schema(columns), ["key"], compact_every=3
    )
    assert table.read().isEmpty()

    chance, expected = random.Random(4), {}
    for batch in range(7):
        rows = {
            key: chance.randint(-3, 9) for key in chance.sample([None, *range(8)], 4)
        }
        expected = {
            key: value for key, value in (expected | rows).items() if value >= 0
        }
        for _ in range(2 if batch in (1, 2) else 1):
            table.upsert(
                create_summary_df(spark, rows.items(), columns),
                batch,
                delete_where="value < 0",
            )
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert {Path(path).parts[-3][-8:] for path in table.log().inputFiles()} == {
        "05-whole",
        "-changes",
    }
