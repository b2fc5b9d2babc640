"""Structured Streaming jobs: continuous sales ingest and live monthly totals.

:func:`start_sales_ingest` watches a landing folder of sales line tables
(parquet files with ``arquivo, lote, linha, texto``; each landed file holds
whole sales files).  Every micro-batch is parsed, resolved against fixed
dimensions and written by ``foreachBatch`` as one epoch of the fact and of the rejects
(:class:`~vitrine.sinks.epochs.EpochSink`).  The checkpoint records which
files each epoch took, and a replayed epoch that was already committed
writes nothing, so a restart neither loses nor repeats a record.

:func:`start_monthly_totals` reads the ingested fact as a stream and keeps
one state row per month in the checkpointed state store.  There is no
watermark: a late row for any month updates that month, however old.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StructField, StructType

from vitrine.functions.measures import pct
from vitrine.plans.star import fact_sales, resolve_sales, sales_rejects, typed_sales
from vitrine.schema import MART_SCHEMAS, REJECTS_SCHEMA
from vitrine.sinks.epochs import EpochSink
from vitrine.sources.lines import LINE_COLUMNS
from vitrine.sources.spreadsheets import sales_records

# The file source skips files much older than the newest it has seen; here none is too old.
ANY_AGE = "36500d"

LINE_SCHEMA = "arquivo string, lote int, linha int, texto string"
# sk_venda of a streamed row: epoch number in the high bits, position in the low 32.
EPOCH_SHIFT = 1 << 32


@dataclass(frozen=True)
class IngestPaths:
    landing: str
    fact: str
    rejects: str
    checkpoint: str


def start_sales_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landed sales files into ``paths.fact`` and ``paths.rejects``."""
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(paths.landing)
        .select(*LINE_COLUMNS)
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        # The resolved sales are numbered and feed two writes; keep them, so
        # that lines are parsed once, then release them.
        resolved = resolve_sales(typed_sales(sales_records(batch)), customers, products, stores).persist()
        try:
            fact = fact_sales(resolved, first_key=(epoch + 1) * EPOCH_SHIFT)
            EpochSink(spark, paths.fact).write(fact, epoch)
            EpochSink(spark, paths.rejects).write(sales_rejects(resolved), epoch)
        finally:
            resolved.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, paths: IngestPaths) -> tuple[DataFrame, DataFrame]:
    """The fact rows and rejects ingested so far (without the epoch column)."""
    fact = EpochSink(spark, paths.fact).read(MART_SCHEMAS["fato_vendas"])
    rejects = EpochSink(spark, paths.rejects).read(REJECTS_SCHEMA)
    return fact, rejects


def start_monthly_totals(spark: SparkSession, fact_path: str, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly totals of the streamed fact up to date in ``out_path``.

    The source is every committed epoch folder of the ingested fact.  Each
    epoch writes the complete, current table; the newest committed epoch is
    the answer (see :func:`read_monthly_totals`).
    """
    fact = (
        spark.readStream.schema(MART_SCHEMAS["fato_vendas"])
        .option("maxFileAge", ANY_AGE)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(fact_path)
    )
    month = fact.select(
        F.floor(F.col("sk_tempo") / 10000).cast("int").alias("ano"),
        (F.floor(F.col("sk_tempo") / 100) % 100).cast("int").alias("mes"),
        "qtd_vendida",
        "receita_bruta",
        "valor_devolvido",
        "receita_liquida",
        "lucro_bruto",
    )
    totals = month.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("total_pedidos"),
        F.sum("qtd_vendida").cast("bigint").alias("volume_pecas"),
        F.sum("receita_bruta").alias("receita_bruta"),
        F.sum("valor_devolvido").alias("total_devolucoes"),
        F.sum("receita_liquida").alias("receita_liquida"),
        F.sum("lucro_bruto").alias("lucro_bruto"),
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        out = batch.select(
            "ano",
            "mes",
            "total_pedidos",
            "volume_pecas",
            "receita_bruta",
            "total_devolucoes",
            "receita_liquida",
            "lucro_bruto",
            pct(F.col("lucro_bruto"), F.col("receita_liquida")).alias("margem_lucro_pct"),
        )
        EpochSink(spark, out_path).write(out, epoch)

    writer = totals.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


_TOTAL = DecimalType(25, 2)
MONTHLY_SCHEMA = StructType(
    [
        StructField("ano", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("total_pedidos", LongType()),
        StructField("volume_pecas", LongType()),
        StructField("receita_bruta", _TOTAL),
        StructField("total_devolucoes", _TOTAL),
        StructField("receita_liquida", _TOTAL),
        StructField("lucro_bruto", _TOTAL),
        StructField("margem_lucro_pct", DecimalType(38, 2)),
    ]
)


def read_monthly_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete monthly table written by :func:`start_monthly_totals`."""
    return EpochSink(spark, out_path).read_latest(MONTHLY_SCHEMA).orderBy("ano", "mes")
