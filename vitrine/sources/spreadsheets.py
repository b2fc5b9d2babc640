"""The four raw inputs of the mart, as named text columns.

Each function takes a line table (see :mod:`vitrine.sources.lines`) and
returns one row per CSV record with the source-order columns
``lote, arquivo, linha`` and snake-case text columns picked by header name.
Values are text exactly as parsed (missing tokens already null); typing is
done by the builders.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.cleaning import strip
from vitrine.sinks.tables import write_parquet
from vitrine.sources.lines import csv_lines, field, parse_records, read_lines, stripped_header

CUSTOMER_TABLE = "cadastro_clientes"
PRODUCT_TABLE = "cadastro_produtos"
STORE_TABLE = "cadastro_lojas"
SALES_TABLE = "base_vendas"
STATE_CODES_TABLE = "siglas_estado"

# Register headers, exact spelling, mapped to their stored names.
CUSTOMER_FIELDS = {
    "Id Cliente": "id_cliente",
    "Nome Completo": "nome_cliente",
    "Genero": "genero",
    "Data de Nacimento": "data_nascimento",
}
PRODUCT_FIELDS = {
    "Id Produto": "id_produto",
    "Nome Produto": "nome_produto",
    "Categoria": "categoria",
    "Marca": "marca",
    "Preço Unit.": "preco_unitario",
    "Custo Unit.": "custo_unitario",
}
SALES_FIELDS = {
    "Data Venda": "data_venda",
    "Id Cliente": "id_cliente",
    "Id Produto": "id_produto",
    "Id Loja": "id_loja",
    "Qtd. Vendida": "qtd_vendida",
    "Qtd. Devolvida": "qtd_devolvida",
    "Preco Unitario": "preco_unitario",
}
STORE_ID_FIELD = "Id Loja"
STORE_CITY_FIELDS = ("Cidade", "Localidade")
STORE_STATE_FIELD = "Estado"
STORE_COUNTRY_FIELD = "Pais"
# The store files carry a preamble: the header is the 4th non-empty line.
STORE_HEADER_LINE = 4

SOURCE = ("lote", "arquivo", "linha")


def land_csv_folders(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the four line tables under ``target`` from folders of CSV files.

    ``source`` holds one folder per table with a folder per load batch, such as
    ``base_vendas/lote=1/vendas_2022.csv``; a table without any file fails before anything
    is written.  Returns all lines, read back, with their table's name as ``tabela``.
    """
    tables = {t: csv_lines(spark, f"{source}/{t}") for t in (CUSTOMER_TABLE, PRODUCT_TABLE, STORE_TABLE, SALES_TABLE)}
    written = {t: write_parquet(lines, f"{target}/{t}.parquet") for t, lines in tables.items()}
    return reduce(DataFrame.unionByName, [df.select(F.lit(t).alias("tabela"), "arquivo", "lote", "linha", "texto") for t, df in written.items()])


@dataclass(frozen=True)
class RawInputs:
    """Line tables of the four raw inputs, plus the state-code reference."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    state_codes: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawInputs:
        codes = spark.read.parquet(f"{folder}/{STATE_CODES_TABLE}.parquet")
        return cls(
            customers=read_lines(spark, folder, CUSTOMER_TABLE),
            products=read_lines(spark, folder, PRODUCT_TABLE),
            stores=read_lines(spark, folder, STORE_TABLE),
            sales=read_lines(spark, folder, SALES_TABLE),
            state_codes=codes,
        )

    def batch(self, lote: int) -> RawInputs:
        """The files of one load batch only."""
        only = F.col("lote") == lote
        return RawInputs(
            self.customers.filter(only),
            self.products.filter(only),
            self.stores.filter(only),
            self.sales.filter(only),
            self.state_codes,
        )

    def batches(self, lotes: list[int]) -> RawInputs:
        keep = F.col("lote").isin(lotes)
        return RawInputs(
            self.customers.filter(keep),
            self.products.filter(keep),
            self.stores.filter(keep),
            self.sales.filter(keep),
            self.state_codes,
        )


def _named(fields: dict[str, str]) -> list[Column]:
    return [field(raw).alias(name) for raw, name in fields.items()]


def _require(records: DataFrame, names: list[str], what: str, header: str = "header") -> DataFrame:
    present = F.lit(True)
    for n in names:
        present = present & F.array_contains(F.col(header), F.lit(n))
    return records.filter(
        F.when(~present, F.raise_error(F.concat(F.lit(f"{what} file lacks a required column: "), F.col("arquivo")))).otherwise(
            F.lit(True)
        )
    )


def customer_records(lines: DataFrame) -> DataFrame:
    """Customer records under snake-case names; a file missing one of the headers fails."""
    recs = _require(parse_records(lines), list(CUSTOMER_FIELDS), "customer")
    return recs.select(*SOURCE, *_named(CUSTOMER_FIELDS))


def product_records(lines: DataFrame) -> DataFrame:
    """Product records under snake-case names; a file missing one of the six headers fails."""
    recs = _require(parse_records(lines), list(PRODUCT_FIELDS), "product")
    return recs.select(*SOURCE, *_named(PRODUCT_FIELDS))


def sales_records(lines: DataFrame) -> DataFrame:
    """Sales records of every yearly file, aligned by header name (absent columns null)."""
    recs = parse_records(lines)
    return recs.select(*SOURCE, *_named(SALES_FIELDS))


def store_file_records(lines: DataFrame) -> DataFrame:
    """Store records with the header's names stripped (``names``), repeated headers kept."""
    recs = parse_records(lines, header_line=STORE_HEADER_LINE)
    return recs.withColumn("names", stripped_header(F.col("header")))


def is_repeated_header() -> Column:
    """True for a store record whose trimmed id field is the header name 'Id Loja'."""
    return F.coalesce(strip(field(STORE_ID_FIELD, "names")) == F.lit(STORE_ID_FIELD), F.lit(False))


def store_records(lines: DataFrame) -> DataFrame:
    """Store records without repeated headers: ``id_loja, cidade, estado, pais`` as text.

    The city comes from 'Cidade' when the file has it, else 'Localidade' (a
    file with neither fails, as does one without ids); absent state or country columns give null.
    """
    recs = _require(store_file_records(lines), [STORE_ID_FIELD], "store", "names").filter(~is_repeated_header())
    has_city = F.array_contains(F.col("names"), F.lit(STORE_CITY_FIELDS[0]))
    has_place = F.array_contains(F.col("names"), F.lit(STORE_CITY_FIELDS[1]))
    recs = recs.filter(
        F.when(
            ~(has_city | has_place),
            F.raise_error(F.concat(F.lit("store file has no city column: "), F.col("arquivo"))),
        ).otherwise(F.lit(True))
    )
    city = F.when(has_city, field(STORE_CITY_FIELDS[0], "names")).otherwise(field(STORE_CITY_FIELDS[1], "names"))
    return recs.select(
        *SOURCE,
        field(STORE_ID_FIELD, "names").alias("id_loja"),
        city.alias("cidade"),
        field(STORE_STATE_FIELD, "names").alias("estado"),
        field(STORE_COUNTRY_FIELD, "names").alias("pais"),
    )


def store_column_choice(lines: DataFrame) -> DataFrame:
    """Per store file: the city column used and whether state and country exist."""
    from vitrine.sources.lines import header_lines

    heads = header_lines(lines, STORE_HEADER_LINE).withColumn("names", stripped_header(F.col("header")))
    has_city = F.array_contains(F.col("names"), F.lit(STORE_CITY_FIELDS[0]))
    has_place = F.array_contains(F.col("names"), F.lit(STORE_CITY_FIELDS[1]))
    city = (
        F.when(has_city, F.lit(STORE_CITY_FIELDS[0]))
        .when(has_place, F.lit(STORE_CITY_FIELDS[1]))
        .otherwise(F.raise_error(F.concat(F.lit("store file has no city column: "), F.col("arquivo"))))
    )
    return heads.select(
        "arquivo",
        city.cast("string").alias("coluna_cidade"),
        F.array_contains(F.col("names"), F.lit(STORE_STATE_FIELD)).alias("tem_estado"),
        F.array_contains(F.col("names"), F.lit(STORE_COUNTRY_FIELD)).alias("tem_pais"),
    )
