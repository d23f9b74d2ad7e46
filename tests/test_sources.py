from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens import Config, Run
from basketlens.config import Source
from basketlens.sources.corpus_files import read_corpus, write_corpus
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.files import Location
from basketlens.sources.inputs import InputReader
from basketlens.sources.schemas import SchemaMismatchError
from basketlens.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from basketlens.sources.small_tables import MAX_COLLECT_ROWS, collect_small_table
from basketlens.sources.tables import BatchLog, KeyedTable, TableNotFoundError, Table
from tests.rows import make_input_df, table, collect_tuples

STORES = [("007", "Hyper"), ("8", ""), ("9", None)]

# Edge cases for CSV parsing.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "007",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "#x",
        "\\N",
        "\0",
    ),
    *("\n", "\r", "\r\n", "a\rb", "a\r", " a\n", "𠀀", "\N{ZERO WIDTH NO-BREAK SPACE}"),
    "x" * 70_000,
]


def inject_failure(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.assert_true(F.rand() < 0, "lost disk").isNull())


class TestInputs:
    @pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
    def test_reads_declared_columns_from_each_file_format(
        self, spark, tmp_path, file_format
    ):
        stores_df = make_input_df(spark, "store_master", STORES)
        folder = str(tmp_path / "stores")
        if file_format == "csv":
            folder = write_csv(stores_df, folder)
        else:
            stores_df.withColumn("extra", F.lit(1)).write.save(folder, file_format)
        inputs = InputReader(
            spark, Config(sources={"store_master": Source(folder, file_format)})
        )
        assert collect_tuples(inputs["store_master"]) == STORES

    def test_reads_catalog_tables_and_registers_input_views(self, spark):
        make_input_df(spark, "store_master", STORES).createOrReplaceTempView(
            "all_stores"
        )
        inputs = InputReader(
            spark, Config(sources={"store_master": Source("all_stores", "table")})
        )
        inputs.register_views("store_master")
        assert collect_tuples(spark.sql("SELECT * FROM store_master")) == STORES

    @pytest.mark.parametrize("read", [InputReader.__getitem__, InputReader.stream])
    def test_schema_mismatch_reports_missing_and_mistyped_columns(
        self, spark, tmp_path, read
    ):
        spark.range(1).toDF("stostocd").write.parquet(
            str(tmp_path / "store_master.parquet")
        )
        with pytest.raises(
            SchemaMismatchError, match="stostocd is bigint.*stoformat is missing"
        ):
            read(InputReader(spark, Config(str(tmp_path))), "store_master")

    def test_collect_small_table_enforces_row_limit(self, spark):
        with pytest.raises(ValueError, match="periods"):
            collect_small_table(spark.range(MAX_COLLECT_ROWS + 1), "periods")


class TestCsv:
    @staticmethod
    def round_trip(df, folder):
        write_csv(df, str(folder))
        assert collect_tuples(
            read_csv(df.sparkSession, str(folder), df.schema)
        ) == collect_tuples(df)

    def test_edge_case_strings_round_trip_in_any_column(self, spark, tmp_path):
        rows = [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS] + [("a", "b")]
        self.round_trip(
            table(spark, "a string, b string", rows).repartition(3), tmp_path
        )

    @settings(max_examples=5, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.tuples(*[st.none() | st.text("a ,\"'\\\r\n\t#é")] * 3), min_size=40)
    )
    def test_random_strings_round_trip(self, spark, tmp_path_factory, rows):
        schema = "a string, b string, c string"
        self.round_trip(table(spark, schema, rows), tmp_path_factory.mktemp("csv"))

    def test_preserves_numeric_precision_and_overwrites_previous_export(
        self, spark, tmp_path
    ):
        write_csv(spark.range(3), str(tmp_path))
        rows = [(1e-9, 2**62), (-0.123456789, None), (None, 0)]
        self.round_trip(table(spark, "value double, id long", rows), tmp_path)

    @pytest.mark.parametrize(
        "text", ["id,name\nx,a\n", "id,name\n1\n", "id,name\n1,a,b\n", "name,id\n1,2\n"]
    )
    def test_rejects_malformed_files(self, spark, tmp_path, text):
        (tmp_path / "part.csv").write_text(text)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_csv(
                spark, str(tmp_path), StructType.fromDDL("id long, name string")
            ).collect()


def test_corpus_has_one_line_per_sequence_and_preserves_tokens(spark, tmp_path):
    sequences = [(["a b", "c\r\nd", "100%20"],), (["茶"],)]
    write_corpus(table(spark, "words array<string>", sequences), str(tmp_path))
    assert spark.read.text(str(tmp_path)).count() == 2
    assert collect_tuples(read_corpus(spark, str(tmp_path))) == sequences


class TestTables:
    @pytest.fixture
    def folder(self, spark, tmp_path):
        return Location(spark, tmp_path / "table")

    @pytest.fixture
    def published(self, spark, tmp_path):
        config = Config(output=str(tmp_path), database="default", session_catalog=True)
        return Run(spark, config).table

    def test_write_overwrites_table(self, spark, folder):
        Table(folder).write(spark.range(5))
        Table(folder).write(spark.range(1), notes={"seed": 3})
        assert collect_tuples(Table(folder).read()) == [(0,)]
        assert Table(folder).notes() == {"seed": 3}

    def test_partial_write_is_not_visible_to_readers(self, spark, folder):
        with pytest.raises(Exception, match="lost disk"):
            Table(folder).write(spark.range(9).union(inject_failure(spark.range(1))))
        with pytest.raises(TableNotFoundError):
            Table(folder).read()

    def test_failed_overwrite_preserves_data_for_path_and_catalog_reads(
        self, spark, published
    ):
        target_table = published("rewritten")
        original_df = target_table.write(spark.range(2))
        with pytest.raises(Exception, match="lost disk"):
            target_table.write(spark.range(9).union(inject_failure(spark.range(1))))
        assert (
            collect_tuples(target_table.read())
            == collect_tuples(spark.table("rewritten"))
            == [(0,), (1,)]
        )
        target_table.write(spark.range(5, 6))
        assert collect_tuples(spark.table("rewritten")) == [(5,)]
        assert collect_tuples(spark.newSession().table("rewritten")) == [(5,)]
        assert collect_tuples(original_df) == [(0,), (1,)]

    def test_failed_partition_write_leaves_table_unchanged(self, spark, folder):
        df = table(spark, "part string, x int", [("01", 1)])
        Table(folder).write(df, partition_by="part")
        with pytest.raises(Exception, match="lost disk"):
            Table(folder).write_partitions(
                inject_failure(df.repartition(2)), "part", ["01"]
            )
        assert collect_tuples(Table(folder).read()) == [("01", 1)]

    def test_batch_log_rejects_out_of_order_batches(self, spark, folder):
        for batch_id in (0, 1, 1):
            BatchLog(folder).write(batch_id, spark.range(1))
        assert collect_tuples(BatchLog(folder).read()) == [(0, 0), (0, 1)]
        with pytest.raises(ValueError, match="after 0"):
            BatchLog(folder).write(0, spark.range(1))

    def test_upsert_keeps_latest_row_per_key_across_snapshots(self, spark, folder):
        keyed_table = KeyedTable(folder, ["key"], full_copy_every=3)
        expected = {}
        for batch_id, keys in [
            (0, "ab"),
            (1, ["b", None]),
            (4, "c"),
            (4, "c"),
            (5, [None]),
        ]:
            expected |= dict.fromkeys(keys, batch_id)
            changes_df = table(
                spark, "key string, x int", [(key, batch_id) for key in keys]
            )
            keyed_table.upsert(changes_df, batch_id)
            assert sorted(keyed_table.read().collect(), key=str) == sorted(
                expected.items(), key=str
            )
        read_batches = {
            Path(file).parents[1].name for file in keyed_table.read().inputFiles()
        }
        assert read_batches == {"batch_id=4", "batch_id=5"}

    def test_catalog_reflects_data_and_schema_changes_immediately(
        self, spark, published
    ):
        target_table = published("published")
        target_table.write(spark.range(1))
        assert collect_tuples(spark.table("published")) == [(0,)]
        target_table.write(
            table(spark, "x int, part string", [(1, "a")]), partition_by="part"
        )
        target_table.write_partitions(
            table(spark, "x int, part string", [(2, "b")]), "part", ["b"]
        )
        assert collect_tuples(spark.table("published")) == [(1, "a"), (2, "b")]
        updated_df = table(spark, "x int, part string", [(3, "b"), (4, "it's 50%/=")])
        target_table.write_partitions(updated_df, "part", ["a", "b", "it's 50%/="])
        assert (
            collect_tuples(spark.table("published"))
            == collect_tuples(target_table.read())
            == collect_tuples(updated_df)
        )

    def test_in_memory_catalog_requires_opt_in(self, spark):
        with pytest.raises(ValueError, match="would vanish"):
            Run(spark, Config(database="default"))

    def test_does_not_overwrite_managed_table_with_same_name(self, spark, published):
        spark.range(3).write.saveAsTable("owned_by_others")
        with pytest.raises(ValueError, match="not an external table"):
            published("owned_by_others").write(spark.range(1))
        assert spark.table("owned_by_others").count() == 3


class TestScratch:
    def test_scope_cleans_up_only_its_own_folders(self, spark):
        unscoped_df = materialize(spark.range(2))
        with scratch_scope():
            scoped_folder = create_scratch_folder(spark)
            assert scoped_folder.exists() and scoped_folder.uri.startswith(
                get_shared_folder(spark)
            )
        assert not scoped_folder.exists()
        assert unscoped_df.count() == 2

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
