"""Sales of partner shops, whose programs write files in their own ways.

Notes may span lines, each file has a date format of its own, and a corrected file comes
again under its old name.  A delivery takes the place of the file's earlier one, with all
its sales and rejects, in the same commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import sized_broadcast
from vitrine.plans.loads import LOADED_FILES, LOADED_FILES_SCHEMA, Append
from vitrine.plans.star import Mart, resolve_sales, sales_rejects, typed_sales
from vitrine.schema import MART_SCHEMAS
from vitrine.sinks.store import RUN_PARTITION, MartStore
from vitrine.sinks.tables import write_parquet
from vitrine.sources.date_formats import dated_as, file_date_formats
from vitrine.sources.lines import field
from vitrine.sources.multiline import parse_multiline
from vitrine.sources.spreadsheets import SALES_FIELDS

PARTNER_TABLE = "vendas_parceiros"
# The date format of each delivery; null where it isn't clear, so that none of its sales were loaded.
DATE_FORMATS_TABLE = "formatos_data"
UNCLEAR_FORMAT = "formato"


def partner_records(lines: DataFrame) -> DataFrame:
    """Sales records as text under snake-case names, with their delivery and first line."""
    return parse_multiline(lines).select("lote", "arquivo", "linha", *[field(raw).alias(name) for raw, name in SALES_FIELDS.items()])


def _without(mart: Mart, files: DataFrame) -> Mart:
    """``mart`` without the sales and rejects of ``files``; its dimensions stay."""
    origin = mart.fato_origem.join(files, "arquivo", "left_anti")
    return Mart(
        **{d: df for d, df in mart.tables().items() if d.startswith("dim_")},
        fato_vendas=mart.fato_vendas.join(origin.select("sk_venda"), "sk_venda", "left_semi"),
        rejeitos=mart.rejeitos.join(files, "arquivo", "left_anti"),
        fato_origem=origin,
    )


def load_partner_sales(spark: SparkSession, lines: DataFrame, target: str) -> bool:
    """Add the deliveries among ``lines`` to the mart under ``target``; false if all were loaded before.

    Of each file only the delivery of the latest batch counts, here or already stored.
    Runs that hold earlier deliveries of these files are written anew without them.
    """
    append = Append.begin(spark, target)
    store, run = append.store, append.run
    loaded = store.read_table(LOADED_FILES, LOADED_FILES_SCHEMA, append.runs, name_run=True)
    stored = loaded.groupBy("arquivo").agg(F.max("lote").alias("__stored"))
    latest = lines.groupBy("arquivo").agg(F.max("lote").alias("lote")).join(stored, "arquivo", "left")
    files = append.keep("entregas", latest.filter(F.col("__stored").isNull() | (F.col("lote") > F.col("__stored"))))
    if files.isEmpty():
        return False
    deliveries = sized_broadcast(files.select("arquivo", "lote"))
    records = append.keep("registros", partner_records(lines.join(deliveries, ["arquivo", "lote"], "left_semi")))
    formats = write_parquet(file_date_formats(records), store.run_path(run, DATE_FORMATS_TABLE))
    dated = records.join(sized_broadcast(formats.select("arquivo", "formato")), "arquivo")
    dated = dated.withColumn("data_venda", dated_as(F.col("data_venda"), F.col("formato")).cast("string"))
    resolved = resolve_sales(typed_sales(dated), *[append.stored[d] for d in ("dim_cliente", "dim_produto", "dim_loja")])
    unclear = formats.filter(F.col("formato").isNull()).select("arquivo", F.lit(UNCLEAR_FORMAT).alias("__unclear"))
    resolved = resolved.join(sized_broadcast(unclear), "arquivo", "left").withColumn("motivo", F.coalesce("__unclear", "motivo"))
    resolved = append.keep("vendas_resolvidas", resolved.drop("__unclear"))

    again = files.filter(F.col("__stored").isNotNull()).select("arquivo")
    # At most one name for each run.
    replaced = [r[0] for r in loaded.join(again, "arquivo", "left_semi").select(RUN_PARTITION).distinct().collect()]
    listed, carried = files.select("arquivo", "lote"), None
    if replaced:
        carried = _without(store.read_mart(replaced), again)
        kept = loaded.filter(F.col(RUN_PARTITION).isin(replaced)).join(again, "arquivo", "left_anti")
        listed = listed.unionByName(kept.select("arquivo", "lote"))
    append.publish({}, resolved, sales_rejects(resolved), listed, replaced, carried)
    return True


def sales_with_origin(store: MartStore, runs: list[str]) -> DataFrame:
    """The fact rows of ``runs`` with the file, batch and line that each comes from."""
    origin = store.read_mart(runs).fato_origem.drop("sk_tempo")
    columns = [f.name for f in MART_SCHEMAS["fato_vendas"].fields if f.name != "sk_venda"]
    return store.read_fact(runs=runs).join(origin, "sk_venda").select("arquivo", "lote", "linha", *columns)
