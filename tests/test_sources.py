"""Sources and sinks on small files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from starmart.sources.archives import read_zipped_csv
from starmart.sources.csv import (
    TRADE_CSV_SCHEMA,
    read_csv_declared,
    read_csv_directory,
    read_csv_inferred,
    read_csv_quoted,
    read_result_csv,
    write_lake_csv,
    write_result_csv,
)
from starmart.sources.csv_tables import CsvTables
from starmart.sources.lake import land_trade_lines, read_lake, replace_lake_part, with_flow
from starmart.sources import parquet
from starmart.sources.parquet import overwrite_table, read_table, write_outcomes


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="iso-8859-1", newline="") as fh:
        fh.write(text)
    return path


def test_inferred_scan_reads_latin1_and_loses_leading_zeros(spark, scratch):
    path = _write(f"{scratch}/PAIS.csv", 'CO_PAIS;CO_PAIS_ISOA3;NO_PAIS;NO_PAIS_ING\n013;AAA;País A;Country A\n'
                                         '249;;País B;Country B\n')
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes)["CO_PAIS"] == "int"
    assert [tuple(r) for r in df.orderBy("CO_PAIS").collect()] == [
        (13, "AAA", "País A", "Country A"), (249, None, "País B", "Country B")]


def test_declared_scan_keeps_codes_and_nulls_bad_numbers(spark, scratch):
    path = _write(f"{scratch}/imp.csv", "CO_ANO;CO_MES;SH4;CO_PAIS;SG_UF_MUN;CO_MUN;KG_LIQUIDO;VL_FOB\n"
                                        "2021;1;0101;013;SP;0100001;5;3000000000\n"
                                        "2021;x;0102;;SP;1000002;;7\n")
    got = [tuple(r) for r in read_csv_declared(spark, path, TRADE_CSV_SCHEMA).collect()]
    assert got == [(2021, 1, "0101", "013", "SP", "0100001", 5, 3_000_000_000),
                   (2021, None, "0102", None, "SP", "1000002", None, 7)]


@pytest.mark.parametrize("use", [lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("VL_FOB").collect()],
                         ids=["all columns", "count", "a column that has not moved"])
@pytest.mark.parametrize("read", [read_csv_declared, read_csv_directory, read_csv_quoted])
def test_reordered_header_is_rejected_whatever_is_read(spark, scratch, read, use):
    path = _write(f"{scratch}/bad.csv", "CO_MES;CO_ANO;SH4;CO_PAIS;SG_UF_MUN;CO_MUN;KG_LIQUIDO;VL_FOB\n"
                                        "1;2021;0101;013;SP;1000001;5;3\n")
    with pytest.raises(Exception, match="(?s)header"):
        use(read(spark, path, TRADE_CSV_SCHEMA))


def test_quoted_scan_keeps_quotes_and_separators(spark, scratch):
    header = ";".join(["CO_SH6", "NO_SH6_POR", "NO_SH6_ESP", "NO_SH6_ING", "CO_SH4", "NO_SH4_POR", "NO_SH4_ESP",
                       "NO_SH4_ING", "CO_SH2", "NO_SH2_POR", "NO_SH2_ESP", "NO_SH2_ING", "CO_NCM_SECROM",
                       "NO_SEC_POR", "NO_SEC_ESP", "NO_SEC_ING"])
    line = '841430;c;;c;8414;"Bombas ""de ar""; outras";x;Pumps;84;Mecânica;x;Mechanical;XVI;Máquinas;x;Machinery'
    path = _write(f"{scratch}/NCM_SH.csv", f"{header}\n{line}\n")
    row = read_csv_quoted(spark, path).first()
    assert row["NO_SH4_POR"] == 'Bombas "de ar"; outras'
    assert row["NO_SH6_ESP"] is None
    assert row["NO_SH2_POR"] == "Mecânica"


def test_lake_csv_round_trip_and_directory_scan(spark, scratch):
    schema = ("co_ano int, co_mes int, sh4 string, co_pais string, sg_uf_mun string, co_mun string, "
              "kg_liquido bigint, vl_fob bigint, published_at timestamp_ntz")
    t = dt.datetime(2021, 2, 3, 4, 5, 6)
    # Made-up lines; one code holds the separator and a quote, one value has outer spaces.
    rows = [(2020, 1, "0101", " 13 ", "SP", "1000001", 1, 2, t), (2021, None, 'a;"b"', None, "", "x", None, 3, t)]
    df = spark.createDataFrame(rows, schema).withColumn("file_year", F.col("co_ano"))
    write_lake_csv(df, f"{scratch}/exp", partition_by=["file_year"])
    back = read_csv_directory(spark, f"{scratch}/exp", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_zip_ingest_reads_every_member_and_quoted_line_breaks(spark, scratch):
    os.makedirs(f"{scratch}/zips")
    header = "ano_exercicio;mes_referencia;ds_municipio;vl_arrecadacao;published_at\n"
    members = {
        "a.csv": header + '2021;1;"Vila\nNova";"1,00";2021-02-03 04:05:06\n',
        "b.csv": header + '2021;;"São ""Carlos""; SP";;2021-02-03 04:05:06\n2021;2;x;NA;2021-02-03 04:05:06\n',
    }
    with zipfile.ZipFile(f"{scratch}/zips/r-2021.zip", "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("iso-8859-1"))
    with zipfile.ZipFile(f"{scratch}/zips/r-2022.zip", "w") as zf:
        zf.writestr("c.csv", (header + "2022;3;Ímã;2,50;2022-04-05 06:07:08\n").encode("iso-8859-1"))
    schema = StructType([StructField("ano_exercicio", IntegerType()), StructField("mes_referencia", IntegerType()),
                         StructField("ds_municipio", StringType()), StructField("vl_arrecadacao", StringType()),
                         StructField("published_at", TimestampNTZType())])
    got = sorted(map(tuple, read_zipped_csv(spark, f"{scratch}/zips", schema).collect()), key=str)
    t1, t2 = dt.datetime(2021, 2, 3, 4, 5, 6), dt.datetime(2022, 4, 5, 6, 7, 8)
    assert got == sorted([(2021, 1, "Vila\nNova", "1,00", t1), (2021, None, 'São "Carlos"; SP', None, t1),
                          (2021, 2, "x", "NA", t1), (2022, 3, "Ímã", "2,50", t2)], key=str)


def test_each_zip_member_is_a_partition_of_its_own(spark, scratch):
    os.makedirs(f"{scratch}/zips/deeper")
    lines = "".join(f"{k};value {k}\n" for k in range(200_000))  # several parsing blocks
    with zipfile.ZipFile(f"{scratch}/zips/deeper/a.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        for name in ("1.csv", "2.CSV", "folder/3.csv", "notes.txt"):
            zf.writestr(name, "n;text\n" + lines)
        zf.writestr("nothing.csv", "")
        zf.writestr("header.csv", "n;text\n")
    zipfile.ZipFile(f"{scratch}/zips/empty.zip", "w").close()
    schema = StructType([StructField("text", StringType()), StructField("n", IntegerType())])
    found = read_zipped_csv(spark, f"file:{scratch}/zips", schema)
    counts = found.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n"), F.min("text")).collect()
    assert [tuple(r)[1:] for r in counts] == [(200_000, 199_999, "value 0")] * 3
    assert read_zipped_csv(spark, f"{scratch}/zips/deeper/a.zip", schema).count() == 600_000
    assert read_zipped_csv(spark, f"{scratch}/zips/empty.zip", schema).count() == 0


def test_lake_reload_replaces_only_one_flow_and_year(spark, scratch):
    schema = ("co_ano int, co_mes int, sh4 string, co_pais string, sg_uf_mun string, co_mun string, "
              "kg_liquido bigint, vl_fob bigint, published_at timestamp_ntz, flow string")
    t = dt.datetime(2021, 1, 1)
    first = [(2020, 1, "0101", "013", "SP", "1", 1, 1, t, "import"), (2021, 1, "0101", "013", "SP", "1", 1, 2, t, "import"),
             (2021, 1, "0101", "013", "SP", "1", 1, 3, t, "export")]
    lake = f"{scratch}/lake"
    land_trade_lines(spark.createDataFrame(first, schema), lake)
    land_trade_lines(spark.createDataFrame(first, schema), lake)
    assert read_lake(spark, lake).count() == 3
    reload = [(2021, 2, "0102", "013", "SP", "1", 1, 20, t, "import"), (2021, 3, "0102", "013", "SP", "1", 1, 21, t, "import")]
    land_trade_lines(spark.createDataFrame(reload, schema), lake)
    got = sorted((r["flow"], r["year"], r["vl_fob"]) for r in read_lake(spark, lake).collect())
    assert got == [("export", 2021, 3), ("import", 2020, 1), ("import", 2021, 20), ("import", 2021, 21)]


def test_lake_part_is_replaced_even_by_nothing(spark, scratch):
    schema = ("co_ano int, co_mes int, sh4 string, co_pais string, sg_uf_mun string, co_mun string, "
              "kg_liquido bigint, vl_fob bigint, published_at timestamp_ntz")
    t, lake = dt.datetime(2021, 1, 1), f"{scratch}/lake"

    def lines(*made):
        return spark.createDataFrame([(year, 1, "0101", "013", "SP", "1", 1, value, t) for year, value in made], schema)

    def held():
        return sorted((r["flow"], r["year"], r["vl_fob"]) for r in read_lake(spark, lake).collect())

    for flow in ("import", "export"):
        land_trade_lines(with_flow(lines((2020, 1), (2021, 2), (2021, 3)), flow), lake)
    others = [("export", 2020, 1), ("export", 2021, 2), ("export", 2021, 3), ("import", 2020, 1)]
    replace_lake_part(lines((2021, 7)), lake, "import", 2021)
    assert held() == [*others, ("import", 2021, 7)]
    with pytest.raises(Exception, match="line of year 2022"):
        replace_lake_part(lines((2021, 8), (2022, 9)), lake, "import", 2021)
    assert held() == [*others, ("import", 2021, 7)]
    for _ in range(2):
        replace_lake_part(lines(), lake, "import", 2021)
        assert held() == others


def test_overwrite_leaves_no_old_file(spark, scratch):
    path = f"{scratch}/t"
    overwrite_table(spark.range(10), path)
    overwrite_table(spark.range(3), path)
    overwrite_table(spark.range(3), path)
    assert sorted(r[0] for r in read_table(spark, path).collect()) == [0, 1, 2]


def test_result_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(2020, 5, 3, 2), (2021, None, 1, None)], "year int, exported bigint, imported bigint, balance bigint")
    path = f"{scratch}/out"
    write_result_csv(df, path)
    write_result_csv(df, path)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "year,exported,imported,balance"
    back = read_result_csv(spark, path, "year int, exported bigint, imported bigint, balance bigint")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", ["Região", "Re\ngião; \"sul\""], ids=["no line break", "quoted line break"])
def test_large_csv_files_are_split_unless_a_field_holds_a_line_break(spark, scratch, name):
    # Made-up states.
    rows = [(f"{k}", f"Estado {k}", "SÃO; \"x\"") for k in range(5000)] + [("XX", name, " ")]
    write_lake_csv(spark.createDataFrame(rows, "sg_uf string, no_uf string, no_regiao string").coalesce(1), f"{scratch}/states")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        found = CsvTables(spark, scratch).states
        tasks = found.select(F.spark_partition_id()).distinct().count()
        assert (tasks > 1) == ("\n" not in name)
        assert sorted(map(tuple, found.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_small_csv_files_are_read_without_a_search_for_line_breaks(spark, scratch, monkeypatch):
    # Made-up states.
    rows = [("AA", "Re\ngião; \"sul\"", " "), ("BB", None, "SÃO"), ("BB", None, "SÃO")]
    write_lake_csv(spark.createDataFrame(rows, "sg_uf string, no_uf string, no_regiao string"), f"{scratch}/states")
    monkeypatch.setattr(CsvTables, "has_line_breaks", lambda self, name: pytest.fail(f"the files of {name} are read twice"))
    assert sorted(map(str, CsvTables(spark, scratch).states.collect())) == sorted(
        map(str, spark.createDataFrame(rows, "sg_uf string, no_uf string, no_regiao string").collect()))


def test_outcomes_are_written_without_sorting_all_rows(spark, scratch, monkeypatch):
    plans, write = [], parquet.write_new_table

    def watched(df, path, partition_by=None):
        plans.append((df._jdf.queryExecution().optimizedPlan().toString(), partition_by))
        write(df, path, partition_by)

    monkeypatch.setattr(parquet, "write_new_table", watched)
    rows = spark.range(10).selectExpr("id", "id > 6 AS late")
    found = write_outcomes(rows, f"{scratch}/lines", "late")
    assert not any("Sort" in plan or by for plan, by in plans)
    assert {late: (n, sorted(r[0] for r in spark.read.parquet(folder).collect())) for late, (n, folder) in found.items()} == {
        True: (3, [7, 8, 9]), False: (7, list(range(7)))}
    none, folder = write_outcomes(rows.where("id < 3"), f"{scratch}/early", "late")[True]
    assert (none, spark.read.parquet(folder).columns, spark.read.parquet(folder).count()) == (0, ["id"], 0)
