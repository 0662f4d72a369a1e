"""A hand-made lake: a few raw rows per table, each planted to exercise one rule.

All names, codes and amounts are made up for the tests.  States `SP` and
`SC` share the municipality name `SAO CARLOS`; `ZZ` is unknown.  Imports
carry an unpadded country (`13`), an unknown country (`999`), the namesake
municipality, an unknown municipality, a value above 32 bits and a year
without exports.  Revenue lines carry a negative amount, a NULL type part,
a label with the separator, one code under two labels, a missing amount, an
unknown municipality and month 13.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

STATES = [("SP", "São Paulo", "SUDESTE"), ("SC", "Santa Catarina", "SUL")]
MUNICIPALITIES = [
    ("1000001", "SAO CARLOS", "São Carlos", "SP"),
    ("1000002", "VILA NOVA", "Vila Nova", "SP"),
    ("2000001", "SAO CARLOS", "São Carlos", "SC"),
    ("9000001", "SEM ESTADO", "Sem Estado", "ZZ"),
]
COUNTRIES = [("013", "AAA", "País A", "Country A"), ("249", "BBB", "País B", "Country B")]
_X = "x"
PRODUCTS = [
    ("010121", "a", "a", "a", "0101", "Cavalos", _X, "Horses", "01", "Animais", _X, "Animals", "I", "Reino animal", _X,
     "Animal products"),
    ("010129", "b", "b", "b", "0101", "Cavalos", _X, "Horses", "01", "Animais", _X, "Animals", "I", "Reino animal", _X,
     "Animal products"),
    ("841430", "c", "c", "c", "8414", 'Bombas "de ar"; outras', _X, "Pumps", "84", "Mecânica", _X, "Mechanical", "XVI",
     "Máquinas", _X, "Machinery"),
    ("880510", "d", "d", "d", "8805", "Lançadores", _X, "Launch gear", "88", "Aeronaves", _X, "Aircraft", "XVII",
     "Transporte", _X, "Transport"),
]
_T = dt.datetime(2024, 1, 1, 12, 0, 0)
IMPORTS = [
    (2020, 1, "8805", "249", "SP", "1000001", 10, 100, _T),
    (2020, 2, "8805", "013", "SP", "1000001", 20, 250, _T),
    (2021, 1, "8414", "13", "SP", "1000001", 5, 40, _T),
    (2021, 3, "8805", "999", "SP", "1000001", 1, 60, _T),
    (2021, 4, "0101", "249", "SC", "2000001", 7, 900, _T),
    (2021, 5, "0101", "249", "SP", "7777777", 3, 30, _T),
    (2021, 6, "8414", "249", "SP", "1000002", 9, 3_000_000_000, _T),
    (2022, 1, "0101", "249", "SP", "1000001", 2, 70, _T),
]
EXPORTS = [
    (2019, 1, "8414", "249", "SP", "1000001", 4, 15, _T),
    (2020, 1, "8414", "249", "SP", "1000001", 8, 500, _T),
    (2021, 2, "8414", "013", "SP", "1000001", 6, 30, _T),
    (2021, 2, "0101", "013", "SP", "1000001", 6, 20, _T),
]
_TYPE_A = ("1 - Correntes", "11 - Tributária", "111 - Impostos", "1112 - Patrimônio", "11120 - Imóveis",
           "111201 - Predial")
REVENUE = [
    (2020, 1, "São Carlos", "Prefeitura", *_TYPE_A, "01 - Tesouro", "110 - Geral", "100,75", _T),
    (2021, 1, "São Carlos", "Prefeitura", *_TYPE_A, "01 - Tesouro", "110 - Geral", "200,50", _T),
    (2021, 2, "São Carlos", "Prefeitura", "1 - Correntes", "11 - Tributária", "112 - Taxas", "1121 - Polícia",
     "11210 - Licença", None, "01 - Tesouro", "310 - Saúde - Geral", "-0,25", _T),
    (2021, 3, "Vila Nova", "Câmara", "1 - Correntes", "11 - Tributária", "112 - Taxas", "1122 - Serviços",
     "11220 - Limpeza", "112201 - Coleta", "01 - Tesouro", "110 - Geral", "10,00", _T),
    (2021, 4, "Vila Nova", "Câmara", "1 - Correntes", "11 - Tributária", "112 - Taxas", "1122 - Serviços",
     "11220 - Limpeza", "112201 - Coleta de lixo", "01 - Tesouro", "110 - Geral", "20,00", _T),
    (2021, 5, "Vila Nova", "Câmara", *_TYPE_A, "01 - Tesouro", "110 - Geral", None, _T),
    (2021, 6, "Lugar Nenhum", "Câmara", *_TYPE_A, "01 - Tesouro", "110 - Geral", "5,00", _T),
    (2021, 13, "Vila Nova", "Câmara", *_TYPE_A, "01 - Tesouro", "110 - Geral", "7,00", _T),
]

SCHEMAS = {
    "states": "sg_uf string, no_uf string, no_regiao string",
    "municipalities": "co_mun_geo string, no_mun string, no_mun_min string, sg_uf string",
    "countries": "co_pais string, co_pais_isoa3 string, no_pais string, no_pais_ing string",
    "products_sh": ("co_sh6 string, no_sh6_por string, no_sh6_esp string, no_sh6_ing string, co_sh4 string, "
                    "no_sh4_por string, no_sh4_esp string, no_sh4_ing string, co_sh2 string, no_sh2_por string, "
                    "no_sh2_esp string, no_sh2_ing string, co_ncm_secrom string, no_sec_por string, "
                    "no_sec_esp string, no_sec_ing string"),
    "trade_imports": ("co_ano int, co_mes int, sh4 string, co_pais string, sg_uf_mun string, co_mun string, "
                      "kg_liquido bigint, vl_fob bigint, published_at timestamp_ntz"),
    "revenue_lines": ("ano_exercicio int, mes_referencia int, ds_municipio string, ds_orgao string, "
                      "ds_categoria string, ds_subcategoria string, ds_fonte string, ds_rubrica string, "
                      "ds_alinea string, ds_subalinea string, ds_fonte_recurso string, ds_cd_aplicacao_fixo string, "
                      "vl_arrecadacao string, published_at timestamp_ntz"),
}
SCHEMAS["trade_exports"] = SCHEMAS["trade_imports"]

ROWS = {
    "states": STATES, "municipalities": MUNICIPALITIES, "countries": COUNTRIES, "products_sh": PRODUCTS,
    "trade_imports": IMPORTS, "trade_exports": EXPORTS, "revenue_lines": REVENUE,
}


def frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}


def write_lake(spark: SparkSession, folder: str) -> str:
    """Store the hand-made raw tables as `<folder>/<name>.parquet`."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
