"""Tests for job outputs (tables, files and quarantined rows) and rerun behavior."""

import csv
import json
import os
from itertools import permutations
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql.functions import col, concat, expr, row_number, to_json

from brickyard import cli, workspace
from brickyard.operators.keyed import get_latest_per_key
from brickyard.plans import (
    audit,
    batch_files,
    exports,
    publish,
    requests,
    resume,
    sites,
)
from brickyard.plans.jobs import COMPLEXES, FLATS, read_archive
from brickyard.records.complexes import publish_complexes
from brickyard.session import DUPLICATE_KEYS_SETTING
from brickyard.sources import archive
from brickyard.sources.batches import (
    parse_batches,
    read_batch_folder,
    write_batches,
)
from brickyard.sources.stored import PartitionedTable, save_table
from brickyard.sources.tables import PAGE_KEYS, POSITION_KEYS, read_sites, read_table
from tests.builders import (
    SITE,
    batch_file,
    cards_html,
    complex_,
    complex_html,
    day,
    fetch,
    flat,
    flat_html,
    make_df,
    links_html,
    listing,
    request,
    write_tables,
)
from tests.support import assert_same_rows, load_tables, collect_rows, sample_folder


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out put")


@pytest.fixture
def crawl(spark, tmp_path) -> str:
    """Write a small crawl for each job, covering every kind of link that yields no record."""
    no_href = '<a class="title bind-click">x</a>'
    return write_tables(
        tmp_path / "data",
        listing_pages=[
            listing("flats", 0, links_html("/1")),
            listing("flats", 1, no_href + links_html("/gone", "/error", "/2")),
            listing("flats", 2, links_html("/1")),
            listing("flats", 3, links_html()),
            listing("flats", 0, links_html("/1"), site="Nowhere"),
            listing("complexes", 1, cards_html("/a", last_page=1)),
            listing("complexes", 2, cards_html("/a", last_page=1)),
        ],
        flat_pages=[
            fetch("/1", flat_html({"Цена": "5 руб.", "Этаж": "7", "этаж": "a<br>b"})),
            fetch("/2", flat_html({"Адрес": "Лесная", "АДРЕС": "other"})),
            fetch("/error", "<h1>503</h1>"),
        ],
        complex_pages=[fetch("/a", complex_html({"Парковка": "Есть"}))],
        batch_files=[
            batch_file("flats", "batches_load_0.txt", '[{"main_Адрес": "kept"}]'),
            batch_file("flats", "batches_load_1.txt", "[{"),
        ],
        run_requests=[request("flats", "0", "x")],
    )


def read_quarantine(spark, output: str, kind: str):
    return spark.read.parquet(f"{output}/quarantine/{kind}")


def get_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }


def test_flats_table_publishes_every_label_and_quarantines_bad_links(
    spark, crawl, output
):
    publish.flats_table(spark, crawl, output, "town_20240101")
    flats_df = spark.table("flats_town_20240101")
    assert not {"main_Cena", "main_Metro", "main_Srok_sdaci"} & set(flats_df.columns)
    assert_same_rows(
        flats_df.select("main_Adres", "main_ADRES_2", "main_Etaj", "main_etaj_2"),
        [(None, None, "7", "a, b")] * 2 + [("Лесная", "other", None, None)],
    )
    reasons_df = read_quarantine(spark, output, "flats_links").select("reason")
    assert_same_rows(
        reasons_df, zip(["no_href", "no_page", "no_info_about", "unknown_site"])
    )


def test_cards_beyond_last_page_are_quarantined(spark, crawl, output):
    publish.complexes_table(spark, crawl, output, "t")
    assert collect_rows(spark.table("complexes_t").select("page_num", "Parkovka")) == [
        (1, "Есть")
    ]
    reasons_df = read_quarantine(spark, output, "complexes_links").select("reason")
    assert collect_rows(reasons_df) == [("past_end",)]


def test_save_table_overwrites_rows_and_schema(spark, output):
    save_table(spark.range(5), "t", "a", output)
    assert collect_rows(
        save_table(spark.sql("SELECT 'x' AS other"), "t", "a", output)
    ) == [("x",)]
    with pytest.raises(ValueError, match="suffix"):
        save_table(spark.range(1), "t", "../a", output)


def test_save_table_accepts_database_qualified_prefix(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS housing")
    save_table(spark.range(2), "housing.flats", "town_20240101")
    assert spark.table("housing.flats_town_20240101").count() == 2


def test_relative_table_path_is_not_resolved_against_warehouse(spark, tmp_path):
    save_table(spark.range(1), "t", "relative", os.path.relpath(tmp_path))
    assert list((tmp_path / "t_relative").glob("*.parquet"))


def test_flats_resume_is_idempotent(spark, crawl, tmp_path):
    output = tmp_path / "out"
    first_run_rows = collect_rows(resume.flats_resume_run(spark, crawl, str(output)))
    mtimes = get_file_mtimes(output / "batches")
    assert sorted((row[2], row[4]) for row in first_run_rows) == [
        (0, "kept"),
        (1, "new"),
        (2, "new"),
    ]
    record_counts = {
        path.parent.name.split("=")[1]: len(json.loads(path.read_text()))
        for path in mtimes
    }
    assert record_counts == {
        "batches_load_1.txt": 1,
        "batches_load_2.txt": 1,
        "batches_load_3.txt": 0,
    }

    spark.sql("DROP TABLE flats_resumed")
    second_run_df = resume.flats_resume_run(spark, crawl, str(output))
    assert_same_rows(
        second_run_df, [(*row[:4], "kept", *row[5:]) for row in first_run_rows]
    )
    assert get_file_mtimes(output / "batches") == mtimes


def test_complexes_resume_quarantines_cards_and_writes_each_batch_once(
    spark, crawl, tmp_path
):
    output = tmp_path / "out"
    first_run_df = resume.complexes_resume_run(spark, crawl, str(output))
    assert collect_rows(first_run_df.select("page_num", "origin", "Ssylka")) == [
        (1, "new", "/a")
    ]
    reasons_df = read_quarantine(spark, str(output), "complexes_links").select(
        "page_num", "reason"
    )
    assert collect_rows(reasons_df) == [(2, "past_end")]
    mtimes = get_file_mtimes(output / "batches")

    second_run_df = resume.complexes_resume_run(spark, crawl, str(output))
    assert collect_rows(second_run_df.select("page_num", "origin", "Ssylka")) == [
        (1, "kept", "/a")
    ]
    assert len(mtimes) == 1 and get_file_mtimes(output / "batches") == mtimes


def test_resume_reads_each_existing_batch_once(spark, crawl, output, configure):
    configure({DUPLICATE_KEYS_SETTING: "false"})
    # Synthetic batches: a duplicate JSON key, an empty page, a duplicate file and a truncated file.
    contents = ['[{"x": "a", "x": "b"}, {"x": "c"}]', "[]", '[{"x": "d"}]', "[{"]
    rows = [
        batch_file("flats", str(page), content) for page, content in enumerate(contents)
    ]
    files_df = make_df(spark, "batch_files", [*rows, rows[2]])
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = files_df.mapInArrow(count_reads, files_df.schema)
    result_df = resume.resume_run(
        FLATS, read_archive(spark, crawl, FLATS), files_df, output, "once"
    )
    assert_same_rows(
        result_df.select("page_num", "pos", "origin", "x"),
        [(0, 0, "kept", "b"), (0, 1, "kept", "c"), (2, 0, "kept", "d")],
    )
    rejected_df = read_quarantine(spark, output, "batch_files").select(
        "content", "reason"
    )
    assert collect_rows(rejected_df) == [("[{", "unreadable")]
    assert read_count.value == 5


def test_record_count_is_exact_when_link_filter_passes_all_rows(
    spark, crawl, output, monkeypatch
):
    monkeypatch.setattr(
        "brickyard.plans.jobs.screen", lambda details, *_: (details, None)
    )
    assert requests.requested_runs(spark, crawl, output).first().records == 3


def test_each_output_contains_only_its_own_records_and_labels(spark, tmp_path, output):
    second_snapshot = {"snapshot_date": day(2)}
    data_dir = write_tables(
        tmp_path / "data",
        listing_pages=[
            listing("flats", 0, links_html("/1"), **overrides)
            for overrides in ({}, second_snapshot)
        ],
        flat_pages=[
            fetch("/1", flat_html({"этаж": "1"})),
            fetch("/1", flat_html({"Этаж": "2", "Вид": "лес"}), **second_snapshot),
        ],
        run_requests=[
            request("flats", "0", "a"),
            request("flats", "0", "b" * 300, **second_snapshot),
        ],
    )
    requests.requested_runs(spark, data_dir, output)
    stored_df = spark.read.parquet(f"{output}/runs/flats_a")
    assert stored_df.columns[-2:] == ["main_Srok_sdaci_izmenenia", "main_etaj"]
    assert collect_rows(stored_df.select("main_etaj")) == [("1",)]
    assert (
        requests.read_output(spark, output, "flats_" + "b" * 300).first().main_Vid
        == "лес"
    )


def test_run_site_resumes_crawl_within_limit_and_overwrites_table(spark, tmp_path):
    pages = [
        listing("flats", n, links_html("/1", "/gone", total="150"))
        for n in (None, 0, 1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        listing_pages=pages,
        flat_pages=[fetch("/1", flat_html({"Этаж": "7"}))],
        batch_files=[
            batch_file("flats", "9", '[{"x": "kept"}]'),
            batch_file("flats", "1", "["),
        ],
    )
    (existing_batch_dir := tmp_path / "left").mkdir()
    (existing_batch_dir / "batches_load_0.txt").write_text("[]")

    def run(on):
        args = (
            "flats",
            SITE,
            day(on),
            1,
            "Whole",
            str(tmp_path / "out"),
            str(existing_batch_dir),
        )
        return sites.run_site(spark, data_dir, *args)

    columns = ["page_num", "origin", "main_Etaj", "x"]
    assert_same_rows(
        run(1).select(columns), [(1, "new", "7", None), (9, "kept", None, "kept")]
    )
    mtimes = get_file_mtimes(tmp_path / "out/batches")
    for kind, reason in (("batch_files", "unreadable"), ("flats_links", "no_page")):
        assert collect_rows(
            read_quarantine(spark, f"{tmp_path}/out", kind).select("reason")
        ) == [(reason,)]
    assert_same_rows(run(1).select(columns[:2]), [(1, "kept"), (9, "kept")])
    assert len(mtimes) == 1 and get_file_mtimes(tmp_path / "out/batches") == mtimes
    run(2)
    assert (
        spark.table("flats_whole").isEmpty()
        and "x" not in spark.table("flats_whole").columns
    )


def test_table_location_defaults_to_warehouse(spark, crawl):
    publish.complexes_table(spark, crawl, suffix="housed")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert all(
        warehouse in path for path in spark.table("complexes_housed").inputFiles()
    )


def test_rerun_overwrites_only_target_output(spark, crawl, output):
    def run(limit, suffix, on=1):
        return requests.run_job(
            spark, crawl, "flats", SITE, day(on), limit, suffix, output
        ).first()

    assert run(0, "a").records == 3
    assert run(1, "b").records == 2
    assert run(0, "a", on=2).records == 0
    assert requests.read_output(spark, output, "flats_a").count() == 0
    limited_df = requests.read_output(spark, output, "flats_b")
    assert_same_rows(
        limited_df.select("page_num", "main_Cena_vsego"), [(0, "5 руб."), (1, "")]
    )


def test_pages_are_split_into_valid_and_rejected(spark, crawl, output):
    audit.rejected_pages(spark, crawl, output)
    rejected_df = read_quarantine(spark, output, "pages").select("html", "reason")
    assert collect_rows(rejected_df) == [("<h1>503</h1>", "no_info_about")]
    assert audit.validate_archive(spark, crawl).valid.count() == 10


def test_compacted_archive_is_partitioned_by_source_and_date(spark, tmp_path, output):
    fetches = [fetch("/1", "old"), fetch("/1", "new", at=1), fetch("/1", None, at=2)]
    archive.current_pages(spark, write_tables(tmp_path, flat_pages=fetches), output)
    stored_df = spark.read.parquet(
        f"{output}/pages/source=flat_pages/snapshot_date={day(1)}"
    )
    assert collect_rows(stored_df.select("html")) == [("new",)]


def test_html_import_preserves_bytes(spark, tmp_path, output):
    folder = tmp_path / "saved/job=flats/site=St. A%2Fb/snapshot_date=2024-01-01"
    folder.mkdir(parents=True)
    (folder / "7.html").write_bytes("\ufeffя\r\n".encode())
    imported_df = archive.import_html_files(
        spark, str(tmp_path / "saved"), output
    ).drop("sha256")
    assert collect_rows(imported_df) == [(7, "flats", "St. A/b", day(1), 7, 4)]


def test_html_import_loads_all_sample_pages(spark, tmp_path, output):
    expected = []
    for page in filter(
        lambda page: page.html, load_tables(sample_folder("sf0.001")).listing_pages
    ):
        crawl_key = page.job, page.site, page.snapshot_date
        folder = tmp_path / "saved/job={}/site={}/snapshot_date={}".format(*crawl_key)
        folder.mkdir(parents=True, exist_ok=True)
        size = (folder / f"{page.fetch_id}.html").write_bytes(page.html.encode())
        expected.append((page.fetch_id, *crawl_key, size, len(page.html)))
    imported_df = archive.import_html_files(spark, str(tmp_path / "saved"), output)
    assert_same_rows(imported_df.drop("sha256"), expected)


def test_publish_batches_handles_arbitrary_files_in_folder(spark, tmp_path, output):
    folder = tmp_path / "files/job=flats/site=Town/snapshot_date=2024-01-01"
    folder.mkdir(parents=True)
    contents = {"load_3.bak": '[{"x": "1"}]', "load_4": "[", "notes.txt": "[]", "5": ""}
    for name, content in (contents | {"_6": '[{"x": "2"}]'}).items():
        (folder / name).write_text(content)
    files_df = read_batch_folder(spark, str(tmp_path / "files"), "flats")
    published_df = publish.publish_batches(FLATS, files_df, output, "folder")
    expected = [(SITE, day(1), 3, 0, "1"), (SITE, day(1), 6, 0, "2")]
    assert_same_rows(published_df.select(*POSITION_KEYS, "x"), expected)
    rejected_df = read_quarantine(spark, output, "batch_files").select(
        "file_name", "content", "reason"
    )
    assert_same_rows(
        rejected_df,
        [
            ("load_4", "[", "unreadable"),
            ("notes.txt", "[]", "no_page"),
            ("5", "", "unreadable"),
        ],
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_batch_folder(spark, str(folder), "flats")


def test_batch_exceeding_json_value_size_limit_is_fully_parsed(spark):
    record_expr = "concat('{\"a\":\"', repeat('x', 1000000 + int(id)), '\"},')"
    files_df = spark.range(1).selectExpr(
        "'1' AS file_name",
        f"concat('[', repeat({record_expr}, 141), '{{}}]') AS content",
    )
    parsed_df = parse_batches(files_df).selectExpr("records", "size(objects)", "reason")
    assert collect_rows(parsed_df) == [(142, 142, None)]


def test_duplicate_json_keys_are_parsed_without_changing_session_config(
    spark, configure
):
    configure({DUPLICATE_KEYS_SETTING: "false"})
    contents = ['[{"b": 1}, {"a": {"b": 1, "b": 2}}]', '[{"a": 3}]', "[", None]
    files_df = make_df(
        spark,
        "batch_files",
        [batch_file("flats", "1", content) for content in contents],
    )
    assert_same_rows(
        parse_batches(files_df).select(to_json("objects")),
        zip(['[{"b":1},{"a":{"b":2}}]', '[{"a":3}]', None, None]),
    )
    assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def test_complexes_published_from_records_and_batches_match(spark, output):
    records_df = read_table(spark, sample_folder("sf0.001"), "complex_records")
    batch_files.save_as_batches(COMPLEXES, records_df, output)
    files_df = read_batch_folder(spark, f"{output}/batches", "complexes")
    round_trip_df = publish.publish_batches(COMPLEXES, files_df, output, "trip")
    position_in_file = (
        row_number().over(Window.partitionBy(*PAGE_KEYS).orderBy("pos")) - 1
    )
    reindexed_df = records_df.dropDuplicates(POSITION_KEYS).withColumn(
        "pos", position_in_file
    )
    expected_df = publish_complexes(reindexed_df.drop("url"))
    assert dict(round_trip_df.dtypes) == dict(expected_df.dtypes)
    assert_same_rows(round_trip_df.select(expected_df.columns), expected_df.collect())


def test_batch_rewrite_overwrites_only_target_page(spark, tmp_path):
    def write(*rows):
        return batch_files.save_as_batches(
            COMPLEXES, make_df(spark, "complex_records", rows), str(tmp_path)
        )

    write(complex_("/a"), complex_("/b"), complex_("/c", page_num=2))
    assert_same_rows(
        write(complex_("/д")).select("page_num", "records"), [(1, 1), (2, 1)]
    )
    (path,) = tmp_path.rglob("file_name=page_1.json/part-*")
    assert '"Ссылка":"/д"' in path.read_text("utf-8")


def test_task_failure_preserves_existing_batch(spark, output):
    def write(text_expr):
        page_df = make_df(spark, "flat_records", [flat("/1", pos=n) for n in range(3)])
        write_batches(page_df.withColumn("text", expr(text_expr)), output, "flats")

    def read_stored_batches():
        files_df = read_batch_folder(spark, output, "flats")
        return [json.loads(row.content) for row in files_df.collect()]

    write("string(pos)")
    with pytest.raises(Exception, match="executor lost"):
        write("IF(pos < 2, '9', raise_error('executor lost'))")
    assert read_stored_batches() == [[0, 1, 2]]
    write("string(-pos)")
    assert read_stored_batches() == [[0, -1, -2]]


def test_large_page_is_written_in_position_order(spark, output):
    objects_df = spark.range(50_000).selectExpr(
        "'' AS site",
        "current_date() AS snapshot_date",
        "id % 2 AS page_num",
        "int(-id) AS pos",
    )
    write_batches(
        objects_df.withColumn("text", col("pos").cast("string")), output, "flats"
    )
    files_df = read_batch_folder(spark, output, "flats")
    arrays = [json.loads(row.content) for row in files_df.collect()]
    assert [(len(array), array == sorted(array)) for array in arrays] == [
        (25_000, True)
    ] * 2


def test_batches_are_written_to_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./out", tmp_path.as_uri())

    def write(rows, empty_pages=()):
        dfs = [
            make_df(spark, "complex_records", records)
            for records in (rows, empty_pages)
        ]
        return batch_files.save_as_batches(
            COMPLEXES, dfs[0], "viewfs://remote/out", dfs[1]
        )

    write(
        [
            complex_("/old"),
            complex_("/z", site="", pos=2),
            complex_("/a", site="", pos=10),
        ]
    )
    files_df = write(
        [complex_("/new")], [complex_("/x"), complex_("/x", site="a+b/%", page_num=7)]
    )
    assert_same_rows(
        files_df.selectExpr(
            "site", "page_num", "variant_get(get(objects, 0), '$.Ссылка', 'string')"
        ),
        [(SITE, 1, "/new"), ("", 1, "/z"), ("a+b/%", 7, None)],
    )
    assert len(list(tmp_path.rglob("site=Town/*/file_name=page_1.json/part-*"))) == 1


def test_mounted_disk_output_matches_hadoop_with_one_file_per_batch(spark, tmp_path):
    mounted_dir = tmp_path / "a mount 100%"
    remote_dir = tmp_path / "remote"
    remote_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.twin.link./out", remote_dir.as_uri()
    )
    site_names = [SITE, "", "../a+b /%41=:[я]?\n"]
    records = [flat("/д", site=name, pos=pos) for name in site_names for pos in (10, 2)]
    objects_df = make_df(spark, "flat_records", records).withColumn(
        "text", concat("url", "pos")
    )
    pages_df = make_df(spark, "flat_records", [flat("/1"), flat("/1", page_num=7)])
    for folder in (str(mounted_dir), "viewfs://twin/out"):
        write_batches(objects_df, folder, "flats", pages_df)

    def read_files(root, pattern):
        paths = [path for path in root.rglob(pattern) if path.is_file()]
        return sorted(
            (path.parent.relative_to(root), path.read_bytes()) for path in paths
        )

    assert len(read_files(mounted_dir, "*")) == 4
    assert read_files(mounted_dir, "*") == read_files(remote_dir, "part-*")


def test_reexport_overwrites_only_target_date_partition(spark, crawl, tmp_path):
    def export(*rows):
        records_df = make_df(spark, "flat_records", rows)
        return exports.export_flats(records_df, read_sites(spark, crawl), str(tmp_path))

    export(flat("/1"), flat('/2,"x"', 2), flat("/3", site="Nowhere"))
    exported_df = export(flat("/new")).select("stamp", "url")
    assert_same_rows(exported_df, [("20240101", "/new"), ("20240102", '/2,"x"')])
    (path,) = (tmp_path / "flats/host=town.test/stamp=20240102").glob("*.csv")
    assert [row["url"] for row in csv.DictReader(path.read_text().splitlines())] == [
        '/2,"x"'
    ]
    assert collect_rows(
        read_quarantine(spark, str(tmp_path), "crawls").select("site")
    ) == [("Nowhere",)]


def test_complexes_export_handles_schema_drift_between_dates(spark, crawl, output):
    for row in (complex_("/a", 1, expert={"вид": "да"}), complex_("/b", 2, floors="9")):
        records_df = make_df(spark, "complex_records", [row])
        exported_df = exports.export_complexes(
            records_df, read_sites(spark, crawl), output
        )
    assert collect_rows(exported_df.select("Ssylka", "Etajej")) == [("/b", "9")]


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    spark, output, monkeypatch
):
    table = PartitionedTable(
        spark, output, "key int, version int, part string", ["part"]
    )

    def merge(*rows):
        updates_df = spark.createDataFrame(rows, table.schema)
        table.merge(
            updates_df,
            lambda existing_df: get_latest_per_key(
                existing_df.union(updates_df), ["key"], ["version"]
            ),
        )

    def fail_after_partial_replace(self, rows, replace=PartitionedTable.replace):
        replace(self, rows.limit(1))
        raise OSError("lost in the middle of the swap")

    merge((1, 1, "a"), (2, 1, "a"), (3, 1, "a"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", fail_after_partial_replace)
        merge((2, 2, "a"))
    merge((2, 2, "a"))
    assert_same_rows(table.read(), [(1, 1, "a"), (2, 2, "a"), (3, 1, "a")])


def test_temp_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert workspace.new_temp_path(session, "stage").startswith(f"{tmp_path}/stage-")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_run_and_report_commands(spark, crawl, output, capsys):
    run_args = ["--data", crawl, "run", "complexes"]
    target_args = ["2024-01-01", "--suffix", "x", "--output", output]
    assert cli.main([*run_args, SITE, *target_args]) == 0
    assert cli.main([*run_args, "Nowhere", *target_args]) == 1
    assert capsys.readouterr().out == "complexes_x: 1 records\nRefused: unknown_site\n"

    assert (
        cli.main(
            ["--data", crawl, "report", "batch_ledger", "--save", f"{output}/ledger"]
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/ledger").count() == 2
