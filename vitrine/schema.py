"""Stored schema of the mart: table and column names, types and nullability.

Readers of the published tables rely on these names and types.  :func:`conform`
casts built rows to the stored types; decimal casts round half away from
zero, and with ANSI mode (Spark's default) an overflow fails the job instead
of storing a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(15, 2)


def _s(*fields: tuple[str, DataType, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


INT, LONG, STR, DATE = IntegerType(), LongType(), StringType(), DateType()

MART_SCHEMAS: dict[str, StructType] = {
    "dim_cliente": _s(
        ("sk_cliente", INT, False),
        ("id_cliente", INT, False),
        ("nome_cliente", STR, False),
        ("genero", STR, True),
        ("data_nascimento", DATE, True),
    ),
    "dim_produto": _s(
        ("sk_produto", INT, False),
        ("id_produto", INT, False),
        ("nome_produto", STR, False),
        ("categoria", STR, True),
        ("marca", STR, True),
        ("preco_unitario", MONEY, True),
        ("custo_unitario", MONEY, True),
    ),
    "dim_tempo": _s(
        ("sk_tempo", INT, False),
        ("data", DATE, False),
        ("ano", INT, False),
        ("mes", INT, False),
        ("dia", INT, False),
        ("trimestre", INT, False),
        ("nome_dia_semana", STR, False),
        ("nome_mes", STR, False),
        ("semestre", STR, False),
        ("nome_trimestre", STR, False),
    ),
    "dim_loja": _s(
        ("sk_loja", INT, False),
        ("id_loja", INT, False),
        ("nome_loja", STR, True),
        ("cidade", STR, True),
        ("estado", STR, True),
        ("pais", STR, True),
    ),
    "fato_vendas": _s(
        ("sk_venda", LONG, False),
        ("sk_cliente", INT, False),
        ("sk_produto", INT, False),
        ("sk_loja", INT, False),
        ("sk_tempo", INT, False),
        ("qtd_vendida", INT, False),
        ("qtd_devolvida", INT, False),
        ("qtd_liquida", INT, False),
        ("preco_unitario", MONEY, False),
        ("custo_unitario", MONEY, False),
        ("receita_bruta", MONEY, False),
        ("valor_devolvido", MONEY, False),
        ("receita_liquida", MONEY, False),
        ("custo_total", MONEY, False),
        ("lucro_bruto", MONEY, False),
    ),
}

REJECTS_SCHEMA = _s(
    ("arquivo", STR, False),
    ("lote", INT, False),
    ("linha", INT, False),
    ("motivo", STR, False),
)

ORIGIN_SCHEMA = _s(
    ("sk_venda", LONG, False),
    ("lote", INT, False),
    ("arquivo", STR, False),
    ("linha", INT, False),
    ("sk_tempo", INT, False),
)

TABLES = ("dim_cliente", "dim_produto", "dim_loja", "dim_tempo", "fato_vendas")

# Declared text-length limits (characters) of the stored label columns.
TEXT_LIMITS = {
    "nome_cliente": 150,
    "nome_produto": 150,
    "nome_loja": 150,
    "categoria": 100,
    "marca": 100,
    "cidade": 100,
    "estado": 100,
    "pais": 100,
    "genero": 20,
    "nome_dia_semana": 20,
    "nome_mes": 20,
    "semestre": 20,
    "nome_trimestre": 20,
}

PRIMARY_KEYS = {
    "dim_cliente": "sk_cliente",
    "dim_produto": "sk_produto",
    "dim_tempo": "sk_tempo",
    "dim_loja": "sk_loja",
    "fato_vendas": "sk_venda",
}
NATURAL_KEYS = {
    "dim_cliente": "id_cliente",
    "dim_produto": "id_produto",
    "dim_tempo": "data",
    "dim_loja": "id_loja",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the stored columns of ``table``, in stored order.

    A missing ``qtd_devolvida`` defaults to 0; any other missing column fails.
    """
    schema = MART_SCHEMAS[table] if table in MART_SCHEMAS else REJECTS_SCHEMA
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "qtd_devolvida":
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{table} lacks column {f.name}")
    return df.select(*cols)


def type_name(t: DataType) -> str:
    """The stored type name: int, bigint, string, date, decimal(15,2)."""
    return t.simpleString()


def stored_columns(spark: SparkSession, paths: list[str], table: str) -> list[tuple[str, str, bool]]:
    """Name, type and nullability of the columns in the files under each of ``paths``.

    Files that differ from the declared names, types or order fail, as does a null in a
    column that may not hold any.
    """
    declared = [(f.name, type_name(f.dataType), f.nullable) for f in MART_SCHEMAS[table].fields]
    for path in paths:
        rows = spark.read.parquet(path)
        found = [(f.name, type_name(f.dataType)) for f in rows.schema.fields][: len(declared)]
        if found != [(name, kind) for name, kind, _ in declared]:
            raise ValueError(f"{path} holds {found}, not the columns of {table}")
        nulls = rows.agg(*[F.count_if(F.col(name).isNull()).alias(name) for name, _, nullable in declared if not nullable]).first()
        if any(nulls):
            raise ValueError(f"{path} holds nulls: {nulls.asDict()}")
    return declared
