"""The job catalog: every job as a function of ``(spark, folder)``.

``folder`` holds the raw line tables (``cadastro_clientes``,
``cadastro_produtos``, ``cadastro_lojas``, ``base_vendas``) and the
``siglas_estado`` reference as parquet.  Each function returns a DataFrame.

Jobs on a single register or the raw sales read only those tables.
Reports and checks run against a *published* mart.  The first job of a
session that needs one runs the full load into a fresh store under the
session's ``spark.checkpoint.dir`` and later jobs of the same session read
that store, exactly as a team would run reports against the loaded mart
instead of rebuilding it per report.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import checkpoint_dir
from vitrine.functions.calendar import calendar_columns, date_key
from vitrine.functions.cleaning import (
    default_then_strip,
    parse_date,
    parse_id,
    parse_money,
    parse_quantity,
    standardize_gender,
    store_label,
    strip_or_default,
)
from vitrine.functions.measures import sales_measures
from vitrine.functions import sql_fragments as _q
from vitrine.plans.star import STAR_SCHEMA_SQL as _STAR
from vitrine.schema import NATURAL_KEYS as _NK
from vitrine.schema import PRIMARY_KEYS as _PK
from vitrine.schema import TEXT_LIMITS as _LIMITS
from vitrine.operators.buckets import bucketed_lookup, write_probe, write_side
from vitrine.operators.joins import lookup
from vitrine.operators.ordering import SOURCE_ORDER, dense_number
from vitrine.plans import customer_sets, extras, history, loads, partners, planning, quality, reports
from vitrine.plans.location import location_dimension
from vitrine.plans.star import (
    Mart,
    dim_customer,
    dim_product,
    dim_store,
    dim_time,
    typed_customers,
    typed_products,
    typed_sales,
    typed_stores,
)
from vitrine.schema import MART_SCHEMAS, TABLES, conform, stored_columns, type_name
from vitrine.sinks.multi_key import read_blocks, write_multi_key_fact
from vitrine.sinks.store import MartStore
from vitrine.sinks.tables import read_clustered_fact, write_clustered_fact, write_parquet
from vitrine.sources.date_formats import file_date_formats
from vitrine.sources.lines import header_lines, long_form, parse_records, read_lines, stripped_header
from vitrine.sources.multiline import parse_multiline
from vitrine.sources.spreadsheets import (
    CUSTOMER_TABLE,
    PRODUCT_TABLE,
    SALES_TABLE,
    STORE_HEADER_LINE,
    STORE_TABLE,
    RawInputs,
    customer_records,
    is_repeated_header,
    product_records,
    sales_records,
    store_column_choice,
    store_file_records,
    store_records,
)

SOURCE = list(SOURCE_ORDER)

_LOCK = threading.Lock()
_PUBLISHED: dict[str, str] = {}


def work_path(spark: SparkSession, what: str) -> str:
    """A new folder name under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/vitrine/{what}-{uuid.uuid4().hex[:12]}"


def raw_inputs(spark: SparkSession, folder: str) -> RawInputs:
    return RawInputs.read(spark, folder)


def input_key(spark: SparkSession, folder: str) -> str:
    """Names the session and the present files of ``folder``'s raw tables; another key means other input."""
    sc = spark.sparkContext
    files = []
    for table in (CUSTOMER_TABLE, PRODUCT_TABLE, STORE_TABLE, SALES_TABLE):
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
        for f in path.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(path):
            files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join([sc.applicationId, *sorted(files)])


def published_store(spark: SparkSession, folder: str) -> MartStore:
    """The store of this session's full load of ``folder`` (loading it on first use, and again when its files change)."""
    key = input_key(spark, folder)
    with _LOCK:
        root = _PUBLISHED.get(key)
        if root is None or not MartStore(spark, root).committed_runs():
            root = work_path(spark, "mart")
            loads.full_load(spark, raw_inputs(spark, folder), root)
            _PUBLISHED[key] = root
    return MartStore(spark, root)


def published_mart(spark: SparkSession, folder: str) -> Mart:
    return published_store(spark, folder).read_mart()


def _staging(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = published_store(spark, folder)
    run = store.committed_runs()[-1]
    return spark.read.parquet(store.run_path(run, f"{loads.STAGING}/{name}"))


# ================================================================ loads and sinks


def mart_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of every raw file into a fresh store; one row per stage count."""
    return loads.full_load(spark, raw_inputs(spark, folder), work_path(spark, "full-load"))


_APPENDED: dict[str, tuple[str, list]] = {}


def _append_all(spark: SparkSession, folder: str) -> tuple[str, list[loads.AppendResult]]:
    """Load every batch in order onto an empty mart (once per session and input)."""
    key = input_key(spark, folder)
    with _LOCK:
        if key not in _APPENDED:
            raw = raw_inputs(spark, folder)
            target = work_path(spark, "append-load")
            results = [loads.append_load(spark, raw, target, lote) for lote in loads.batch_numbers(raw)]
            _APPENDED[key] = (target, results)
        return _APPENDED[key]


def mart_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batches one by one onto an empty mart; new rows of the last batch."""
    _, results = _append_all(spark, folder)
    return results[-1].counts


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the last batch appends after the earlier batches were loaded."""
    _, results = _append_all(spark, folder)
    return results[-1].added.fato_vendas


def rejected_sales_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batches one by one, with rejects entering once their ids are registered; what became of them."""
    raw, target = raw_inputs(spark, folder), work_path(spark, "recovery")
    for lote in loads.batch_numbers(raw):
        loads.append_load(spark, raw, target, lote, recover=True)
    return loads.sales_recovery(MartStore(spark, target))


def partner_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Add the partner shops' files, batch by batch, to a freshly loaded mart; their fact rows."""
    target = work_path(spark, "partners")
    loads.full_load(spark, raw_inputs(spark, folder), target)
    lines = read_lines(spark, folder, partners.PARTNER_TABLE)
    store = MartStore(spark, target)
    own = store.committed_runs()
    for lote in sorted(r["lote"] for r in lines.select("lote").distinct().collect()):
        partners.load_partner_sales(spark, lines.filter(F.col("lote") == lote), target)
    return partners.sales_with_origin(store, [r for r in store.committed_runs() if r not in own])


def mart_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check's result on the loaded mart; a mart too faulty to publish is loaded unchecked and reported on."""
    try:
        mart = published_mart(spark, folder)
    except loads.GateError:
        root = work_path(spark, "unchecked")
        loads.full_load(spark, raw_inputs(spark, folder), root, gate=False)
        mart = MartStore(spark, root).read_mart()
    return quality.validation_report(mart)


def mart_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five tables to this session's refresh target, replacing what it held."""
    mart = published_mart(spark, folder)
    key = f"refresh {spark.sparkContext.applicationId} {folder}"
    with _LOCK:
        root = _PUBLISHED.setdefault(key, work_path(spark, "refresh"))
    return refresh_tables(spark, {t: getattr(mart, t) for t in TABLES}, root)


def refresh_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the tables under ``root`` with ``tables`` in one publish; counts read back."""
    store = MartStore(spark, root)
    run = store.new_run()
    for name in TABLES:
        df = conform(tables[name], name)
        path = store.run_path(run, name)
        if name == "fato_vendas":
            write_clustered_fact(df, path)
        else:
            df.write.mode("errorifexists").parquet(path)
    store.commit([run])
    published = store.read_mart()
    return reduce_union([getattr(published, t).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas") for t in TABLES])


def reduce_union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fact_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written partitioned by year and sorted by date and keys, read back."""
    fact = published_mart(spark, folder).fato_vendas
    path = work_path(spark, "fact-clustered")
    write_clustered_fact(fact, path)
    return read_clustered_fact(spark, path)


def fact_multi_key_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written in blocks with narrow ranges of customers, products and stores; each row's block."""
    path = work_path(spark, "fact-blocks")
    write_multi_key_fact(published_mart(spark, folder).fato_vendas, path)
    return read_blocks(spark, path).select("sk_venda", "sk_cliente", "sk_produto", "sk_loja", "bloco")


def dim_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the second batch added to a dimension stored from the first batch."""
    raw = raw_inputs(spark, folder)
    path = work_path(spark, "dim-cliente")
    stored = write_parquet(dim_customer(typed_customers(customer_records(raw.batch(1).customers))), path)
    new = loads.insert_if_absent(
        stored,
        typed_customers(customer_records(raw.batch(2).customers)),
        "id_cliente",
        "sk_cliente",
        ["nome_cliente", "genero", "data_nascimento"],
        "dim_cliente",
    )
    added_path = work_path(spark, "dim-cliente-added")
    added = write_parquet(new, added_path)
    added.write.mode("append").parquet(path)
    return added


# ================================================================ sources


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_inputs(spark, folder)
    frames = [long_form(parse_records(lines)) for lines in (raw.customers, raw.products, raw.sales)]
    return reduce_union(frames)


def csv_scan_header_offset(spark: SparkSession, folder: str) -> DataFrame:
    return long_form(parse_records(raw_inputs(spark, folder).stores, header_line=STORE_HEADER_LINE))


def multiline_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Named text fields of the partner shops' files, whose notes may span lines."""
    return long_form(parse_multiline(read_lines(spark, folder, partners.PARTNER_TABLE)))


def partner_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The date format of every delivered partner file, as its own values show it."""
    return file_date_formats(partners.partner_records(read_lines(spark, folder, partners.PARTNER_TABLE)))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    recs = sales_records(raw_inputs(spark, folder).sales)
    return recs.select(
        "arquivo", "lote", "linha", "data_venda", "id_cliente", "id_produto", "id_loja",
        "qtd_vendida", "qtd_devolvida", "preco_unitario",
    )


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    recs = product_records(raw_inputs(spark, folder).products)
    return recs.select(
        "arquivo", "linha", "id_produto", "nome_produto", "categoria", "marca", "preco_unitario", "custo_unitario"
    )


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    heads = header_lines(raw_inputs(spark, folder).stores, STORE_HEADER_LINE)
    return heads.select(
        "arquivo", F.posexplode(stripped_header(F.col("header"))).alias("pos", "coluna")
    ).select("arquivo", (F.col("pos") + 1).cast("int").alias("posicao"), "coluna")


def optional_column_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return store_column_choice(raw_inputs(spark, folder).stores)


def drop_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    recs = store_file_records(raw_inputs(spark, folder).stores)
    return recs.filter(is_repeated_header()).select("arquivo", "linha")


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_inputs(spark, folder)

    def row(name: str, df: DataFrame, key) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("registros"), F.count_if(key.isNull()).alias("sem_chave")).select(
            F.lit(name).alias("entrada"), "registros", "sem_chave"
        )

    return reduce_union(
        [
            row("clientes", customer_records(raw.customers), parse_id(F.col("id_cliente"))),
            row("produtos", product_records(raw.products), parse_id(F.col("id_produto"))),
            row("lojas", store_records(raw.stores), parse_id(F.col("id_loja"))),
            row("vendas", sales_records(raw.sales), parse_date(F.col("data_venda"))),
        ]
    )


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stored columns of the five tables as their files hold them: position, name, type, nullability."""
    store = published_store(spark, folder)
    rows = []
    for t in TABLES:
        found = stored_columns(spark, [store.run_path(run, t) for run in store.committed_runs()], t)
        rows += [(t, pos, name, kind, nullable) for pos, (name, kind, nullable) in enumerate(found, start=1)]
    return spark.createDataFrame(rows, "tabela string, posicao int, coluna string, tipo string, anulavel boolean")


# ================================================================ column jobs


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_records(raw_inputs(spark, folder).sales)


def coerce_id_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).select(
        "arquivo",
        "linha",
        parse_id(F.col("id_cliente")).alias("id_cliente"),
        parse_id(F.col("id_produto")).alias("id_produto"),
        parse_id(F.col("id_loja")).alias("id_loja"),
    )


def coerce_quantity_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).select(
        "arquivo",
        "linha",
        parse_quantity(F.col("qtd_vendida")).alias("qtd_vendida"),
        parse_quantity(F.col("qtd_devolvida")).alias("qtd_devolvida"),
    )


def coerce_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).select("arquivo", "linha", parse_date(F.col("data_venda")).alias("data_venda"))


def date_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).select(
        "arquivo", "linha", date_key(parse_date(F.col("data_venda"))).cast("int").alias("sk_tempo")
    )


def clean_money_columns(spark: SparkSession, folder: str) -> DataFrame:
    recs = product_records(raw_inputs(spark, folder).products)
    return recs.select(
        "arquivo",
        "linha",
        parse_money(F.col("preco_unitario")).alias("preco_unitario"),
        parse_money(F.col("custo_unitario")).alias("custo_unitario"),
    )


def standardize_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    recs = customer_records(raw_inputs(spark, folder).customers)
    return recs.select("arquivo", "linha", standardize_gender(F.col("genero")).alias("genero"))


def fill_text_defaults(spark: SparkSession, folder: str) -> DataFrame:
    recs = store_records(raw_inputs(spark, folder).stores)
    return recs.select(
        "arquivo",
        "linha",
        default_then_strip(F.col("cidade")).alias("cidade"),
        default_then_strip(F.col("estado")).alias("estado"),
        strip_or_default(F.col("pais")).alias("pais"),
    )


def compose_store_label(spark: SparkSession, folder: str) -> DataFrame:
    recs = store_records(raw_inputs(spark, folder).stores)
    sid = parse_id(F.col("id_loja"))
    return recs.filter(sid.isNotNull()).select(
        "arquivo", "linha", sid.alias("id_loja"), store_label(sid, default_then_strip(F.col("cidade"))).alias("nome_loja")
    )


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free calendar over the span of valid sale dates (one row per day)."""
    dates = _sales(spark, folder).select(parse_date(F.col("data_venda")).alias("d"))
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("data"))
    return conform(days.select(*calendar_columns(F.col("data"))), "dim_tempo")


def _stored(spark: SparkSession, dimension: DataFrame) -> DataFrame:
    """The dimension written once, for jobs that read it more than once."""
    return write_parquet(dimension, work_path(spark, "dimension"))


def cost_lookup(spark: SparkSession, folder: str) -> DataFrame:
    products = _stored(spark, build_dim_product(spark, folder))
    typed = typed_sales(_sales(spark, folder))
    x = lookup(typed, products, "id_produto", "id_produto", [F.col("custo_unitario").alias("custo_dim")])
    return x.select("arquivo", "linha", F.coalesce(F.col("custo_dim"), F.lit(0).cast("decimal(15,2)")).alias("custo_unitario"))


def sales_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    products = _stored(spark, build_dim_product(spark, folder))
    typed = typed_sales(_sales(spark, folder))
    x = lookup(typed, products, "id_produto", "id_produto", [F.col("custo_unitario").alias("custo_dim")])
    cost = F.coalesce(F.col("custo_dim"), F.lit(0).cast("decimal(15,2)"))
    return x.select("arquivo", "linha", *sales_measures(F.col("qtd_vendida"), F.col("qtd_devolvida"), F.col("preco_unitario"), cost))


def surrogate_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    x = typed_sales(_sales(spark, folder))
    x = lookup(x, _stored(spark, build_dim_customer(spark, folder)), "id_cliente", "id_cliente", ["sk_cliente"])
    x = lookup(x, _stored(spark, build_dim_product(spark, folder)), "id_produto", "id_produto", ["sk_produto"])
    x = lookup(x, _stored(spark, build_dim_store(spark, folder)), "id_loja", "id_loja", ["sk_loja"])
    return x.select("arquivo", "linha", "sk_cliente", "sk_produto", "sk_loja")


def bucketed_customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's customer key and gender, looked up in two tables that share the sales' buckets."""
    base, buckets = work_path(spark, "buckets"), max(8, spark.sparkContext.defaultParallelism)
    name = f"vendas_{uuid.uuid4().hex}"
    sales = typed_sales(_sales(spark, folder)).select("arquivo", "linha", "id_cliente")
    probe, hot = write_probe(sales, "id_cliente", name, f"{base}/vendas", buckets)
    customers = _stored(spark, build_dim_customer(spark, folder))
    keys = write_side(customers.select("id_cliente", "sk_cliente"), "id_cliente", f"{name}_chaves", f"{base}/chaves", buckets, hot)
    people = write_side(customers.select("id_cliente", "genero"), "id_cliente", f"{name}_clientes", f"{base}/clientes", buckets, hot)
    found = bucketed_lookup(bucketed_lookup(probe, keys, "id_cliente", ["sk_cliente"]), people, "id_cliente", ["genero"])
    return found.select("arquivo", "linha", "sk_cliente", "genero")


def dense_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    return dense_number(_sales(spark, folder).select(*SOURCE), "numero").select("arquivo", "linha", "numero")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids listed more than once, with the winning (first) listing."""
    typed = typed_customers(customer_records(raw_inputs(spark, folder).customers)).filter(F.col("id_cliente").isNotNull())
    g = typed.groupBy("id_cliente").agg(
        F.min(F.struct(*SOURCE)).alias("first"), F.count(F.lit(1)).alias("registros")
    )
    return g.filter(F.col("registros") > 1).select("id_cliente", "first.arquivo", "first.linha", "registros")


# ================================================================ builders


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dim_customer(typed_customers(customer_records(raw_inputs(spark, folder).customers)))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dim_product(typed_products(product_records(raw_inputs(spark, folder).products)))


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return dim_store(typed_stores(store_records(raw_inputs(spark, folder).stores)))


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return dim_time(typed_sales(_sales(spark, folder)))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return published_mart(spark, folder).fato_vendas


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return published_mart(spark, folder).rejeitos


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return location_dimension(_stored(spark, build_dim_store(spark, folder)), raw_inputs(spark, folder).state_codes)


# ================================================================ reports


def monthly_revenue_profit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_profit(published_mart(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_revenue(published_mart(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_margin(published_mart(spark, folder))


def state_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_performance(published_mart(spark, folder))


def store_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_return_rate(published_mart(spark, folder))


def monthly_growth_ytd(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_growth_ytd(published_mart(spark, folder))


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_summary(published_mart(spark, folder))


def monthly_sales_recent_first(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_recent_first(published_mart(spark, folder))


def top_products_net_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_net_quantity(published_mart(spark, folder))


def sales_star_view(spark: SparkSession, folder: str) -> DataFrame:
    return extras.sales_star_view(published_mart(spark, folder))


def product_abc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return extras.product_abc_curve(published_mart(spark, folder))


def monthly_unique_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return extras.monthly_unique_customers_approx(published_mart(spark, folder))


def unique_customers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Exact unique customers from any month to any later one, from monthly customer sets alone."""
    path = work_path(spark, "customer-sets")
    customer_sets.add_customer_sets(published_mart(spark, folder).fato_vendas, path)
    return customer_sets.unique_customers_by_span(_stored(spark, customer_sets.read_customer_sets(spark, path)))


def late_sales_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    mart = published_mart(spark, folder)
    return extras.late_sales_by_batch(mart, mart.fato_origem)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    mart = published_mart(spark, folder)
    raw = raw_inputs(spark, folder)
    return extras.load_audit(raw.sales, sales_records(raw.sales), mart.fato_origem, mart.rejeitos)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    mart = published_mart(spark, folder)
    resolved = _staging(spark, folder, "vendas_resolvidas")
    return extras.revenue_reconciliation(mart, resolved)


def ignored_dimension_updates(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_inputs(spark, folder)
    return extras.ignored_dimension_updates(
        {
            "dim_cliente": _stored(spark, build_dim_customer(spark, folder)),
            "dim_produto": _stored(spark, build_dim_product(spark, folder)),
            "dim_loja": _stored(spark, build_dim_store(spark, folder)),
        },
        typed_customers(customer_records(raw.customers)),
        typed_products(product_records(raw.products)),
        typed_stores(store_records(raw.stores)),
    )


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    dim = build_dim_product(spark, folder)
    return reports.table_preview(dim, "sk_produto", ["sk_produto", "id_produto", "nome_produto", "categoria", "preco_unitario"], 20)


def _register_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The day from which each register file's listings hold."""
    return spark.read.parquet(f"{folder}/vigencia_cadastros.parquet")


def dim_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of customers, products and stores, written as one table for each dimension."""
    return history.write_history(raw_inputs(spark, folder), _register_dates(spark, folder), work_path(spark, "history"))


def profit_at_sale_date_cost(spark: SparkSession, folder: str) -> DataFrame:
    products = _stored(spark, history.product_versions(raw_inputs(spark, folder), _register_dates(spark, folder)))
    return history.profit_at_sale_date_cost(published_mart(spark, folder), products)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return planning.customer_rfm_segments(_stored(spark, planning.customer_totals(published_mart(spark, folder))))


def same_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    return planning.same_store_growth(published_mart(spark, folder), spark.read.parquet(f"{folder}/aberturas_lojas.parquet"))


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.store_revenue_forecast(published_mart(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return planning.customer_cohort_retention(published_mart(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube, written as a table that dashboards read."""
    return _stored(spark, planning.sales_cube(published_mart(spark, folder)))


# ================================================================ checks


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(published_mart(spark, folder))


def check_measure_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_measure_values(published_mart(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(published_mart(spark, folder))


def check_min_volume(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_min_volume(published_mart(spark, folder))


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_null_keys(published_mart(spark, folder))


def check_negative_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_negative_inputs(published_mart(spark, folder))


def check_any_orphan(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_any_orphan(published_mart(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(published_mart(spark, folder))


def check_column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_column_constraints(published_mart(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_profile(published_mart(spark, folder))


def orphan_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_anti_join(published_mart(spark, folder))


def multi_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_left_join(published_mart(spark, folder))


# ================================================================ reference SQL
#
# DuckDB SQL over the raw tables, stating what each job above returns; tests
# compare the jobs with them.  The star schema CTEs come first.



def _long(rec: str) -> str:
    return f"""SELECT arquivo, lote, linha, header[i] AS coluna, {_q.missing_as_null('fields[i]')} AS valor
FROM (SELECT *, unnest(generate_series(1, len(header))) AS i FROM {rec})"""


CSV_SCAN_SQL = _STAR + f"{_long('cli_rec')}\nUNION ALL\n{_long('prd_rec')}\nUNION ALL\n{_long('ven_rec')}"

CSV_SCAN_HEADER_OFFSET_SQL = _STAR + _long("loj_rec")

UNION_BY_NAME_SQL = _STAR + f"""
SELECT arquivo, lote, linha, {_q.field('Data Venda')} AS data_venda, {_q.field('Id Cliente')} AS id_cliente,
       {_q.field('Id Produto')} AS id_produto, {_q.field('Id Loja')} AS id_loja,
       {_q.field('Qtd. Vendida')} AS qtd_vendida, {_q.field('Qtd. Devolvida')} AS qtd_devolvida,
       {_q.field('Preco Unitario')} AS preco_unitario
FROM ven_rec"""

PROJECT_RENAME_SQL = _STAR + f"""
SELECT arquivo, linha, {_q.field('Id Produto')} AS id_produto, {_q.field('Nome Produto')} AS nome_produto,
       {_q.field('Categoria')} AS categoria, {_q.field('Marca')} AS marca,
       {_q.field('Preço Unit.')} AS preco_unitario, {_q.field('Custo Unit.')} AS custo_unitario
FROM prd_rec"""

NORMALIZE_HEADERS_SQL = _STAR + """
SELECT arquivo, CAST(i AS INTEGER) AS posicao, names[i] AS coluna
FROM (SELECT *, unnest(generate_series(1, len(names))) AS i FROM loj_hdr)"""

OPTIONAL_COLUMN_FALLBACK_SQL = _STAR + """
SELECT arquivo, CASE WHEN list_contains(names, 'Cidade') THEN 'Cidade' ELSE 'Localidade' END AS coluna_cidade,
       list_contains(names, 'Estado') AS tem_estado, list_contains(names, 'Pais') AS tem_pais
FROM loj_hdr"""

DROP_REPEATED_HEADERS_SQL = _STAR + f"""
SELECT arquivo, linha FROM loj_rec WHERE {_q.strip(_q.field('Id Loja', 'names'))} = 'Id Loja'"""

DROP_NULL_KEYS_SQL = _STAR + """
SELECT 'clientes' AS entrada, COUNT(*) AS registros, COUNT(*) FILTER (WHERE id_cliente IS NULL) AS sem_chave FROM cli_typed
UNION ALL SELECT 'produtos', COUNT(*), COUNT(*) FILTER (WHERE id_produto IS NULL) FROM prd_typed
UNION ALL SELECT 'lojas', COUNT(*), COUNT(*) FILTER (WHERE id_loja IS NULL) FROM loj_typed
UNION ALL SELECT 'vendas', COUNT(*), COUNT(*) FILTER (WHERE data_venda IS NULL) FROM ven_typed"""

COERCE_ID_COLUMNS_SQL = _STAR + "SELECT arquivo, linha, id_cliente, id_produto, id_loja FROM ven_typed"
COERCE_QUANTITY_COLUMNS_SQL = _STAR + "SELECT arquivo, linha, qtd_vendida, qtd_devolvida FROM ven_typed"
COERCE_DATE_COLUMNS_SQL = _STAR + "SELECT arquivo, linha, data_venda FROM ven_typed"
DATE_KEY_SQL = _STAR + """
SELECT arquivo, linha, CAST(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS INTEGER) AS sk_tempo
FROM ven_typed"""

CLEAN_MONEY_COLUMNS_SQL = _STAR + "SELECT arquivo, linha, preco_unitario, custo_unitario FROM prd_typed"
STANDARDIZE_GENDER_SQL = _STAR + "SELECT arquivo, linha, genero FROM cli_typed"
FILL_TEXT_DEFAULTS_SQL = _STAR + "SELECT arquivo, linha, cidade, estado, pais FROM loj_typed"
COMPOSE_STORE_LABEL_SQL = _STAR + """
SELECT arquivo, linha, id_loja, 'Loja ' || CAST(id_loja AS VARCHAR) || ' - ' || cidade AS nome_loja
FROM loj_typed WHERE id_loja IS NOT NULL"""

CALENDAR_ATTRIBUTES_SQL = _STAR + f"""
SELECT {_q.calendar_select('data')}
FROM (SELECT CAST(unnest(generate_series(min(data_venda), max(data_venda), INTERVAL 1 DAY)) AS DATE) AS data
      FROM ven_typed HAVING min(data_venda) IS NOT NULL)"""

DEDUP_KEEP_FIRST_SQL = _STAR + """
SELECT id_cliente, arg_min(arquivo, (lote, arquivo, linha)) AS arquivo, arg_min(linha, (lote, arquivo, linha)) AS linha,
       COUNT(*) AS registros
FROM cli_typed WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING COUNT(*) > 1"""

DENSE_SURROGATE_KEY_SQL = _STAR + """
SELECT arquivo, linha, CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS BIGINT) AS numero FROM ven_rec"""

SURROGATE_KEY_LOOKUP_SQL = _STAR + "SELECT arquivo, linha, sk_cliente, sk_produto, sk_loja FROM ven_resolved"

COST_LOOKUP_SQL = _STAR + """
SELECT arquivo, linha, COALESCE(custo_dim, CAST(0 AS DECIMAL(15,2))) AS custo_unitario FROM ven_resolved"""

SALES_MEASURES_SQL = _STAR + """
SELECT arquivo, linha, qtd_vendida - qtd_devolvida AS qtd_liquida,
       CAST(qtd_vendida * preco_unitario AS DECIMAL(15,2)) AS receita_bruta,
       CAST(qtd_devolvida * preco_unitario AS DECIMAL(15,2)) AS valor_devolvido,
       CAST((qtd_vendida - qtd_devolvida) * preco_unitario AS DECIMAL(15,2)) AS receita_liquida,
       CAST((qtd_vendida - qtd_devolvida) * c AS DECIMAL(15,2)) AS custo_total,
       CAST((qtd_vendida - qtd_devolvida) * (preco_unitario - c) AS DECIMAL(15,2)) AS lucro_bruto
FROM (SELECT *, COALESCE(custo_dim, CAST(0 AS DECIMAL(15,2))) AS c FROM ven_resolved)"""

BUILD_DIM_LOCATION_SQL = _STAR + """
SELECT CAST(row_number() OVER (ORDER BY sk) AS INTEGER) AS sk_localizacao, p.cidade, p.estado, s.sigla AS sigla_estado, p.pais
FROM (SELECT cidade, estado, min(sk_loja) AS sk, arg_min(pais, sk_loja) AS pais FROM dim_loja GROUP BY cidade, estado) p
LEFT JOIN siglas_estado s ON s.estado = p.estado"""

SALES_STAR_VIEW_SQL = _STAR + """
SELECT f.sk_venda, t.data, t.ano, t.mes, c.id_cliente, c.nome_cliente, p.id_produto, p.nome_produto, p.categoria,
       s.id_loja, s.nome_loja, s.estado, f.qtd_vendida, f.qtd_devolvida, f.receita_liquida, f.lucro_bruto
FROM fato_vendas f
JOIN dim_tempo t ON f.sk_tempo = t.sk_tempo
JOIN dim_cliente c ON f.sk_cliente = c.sk_cliente
JOIN dim_produto p ON f.sk_produto = p.sk_produto
JOIN dim_loja s ON f.sk_loja = s.sk_loja"""

TABLE_ROW_COUNTS_SQL = _STAR + """
SELECT 'dim_cliente' AS tabela, COUNT(*) AS linhas FROM dim_cliente
UNION ALL SELECT 'dim_produto', COUNT(*) FROM dim_produto
UNION ALL SELECT 'dim_loja', COUNT(*) FROM dim_loja
UNION ALL SELECT 'dim_tempo', COUNT(*) FROM dim_tempo
UNION ALL SELECT 'fato_vendas', COUNT(*) FROM fato_vendas"""

CHECK_MEASURE_VALUES_SQL = _STAR + """
SELECT 'valores_medidas' AS checagem, COUNT(*) FILTER (WHERE receita_bruta < 0 OR receita_liquida < 0 OR lucro_bruto IS NULL) AS violacoes,
       COUNT(*) FILTER (WHERE receita_bruta < 0 OR receita_liquida < 0 OR lucro_bruto IS NULL) = 0 AS aprovado
FROM fato_vendas"""

CHECK_NULL_KEYS_SQL = _STAR + """
SELECT 'chaves_nulas' AS checagem, COUNT(*) FILTER (WHERE sk_cliente IS NULL OR sk_produto IS NULL OR sk_loja IS NULL OR sk_tempo IS NULL) AS violacoes,
       COUNT(*) FILTER (WHERE sk_cliente IS NULL OR sk_produto IS NULL OR sk_loja IS NULL OR sk_tempo IS NULL) = 0 AS aprovado
FROM fato_vendas"""

CHECK_NEGATIVE_INPUTS_SQL = _STAR + """
SELECT 'entradas_negativas' AS checagem, COUNT(*) FILTER (WHERE preco_unitario < 0 OR qtd_vendida < 0) AS violacoes,
       COUNT(*) FILTER (WHERE preco_unitario < 0 OR qtd_vendida < 0) = 0 AS aprovado
FROM fato_vendas"""

CHECK_MIN_VOLUME_SQL = _STAR + """
SELECT COUNT(*) AS linhas, CAST(1145000 AS BIGINT) AS minimo, COUNT(*) >= 1145000 AS aprovado FROM fato_vendas"""

_FK = {"dim_cliente": "sk_cliente", "dim_produto": "sk_produto", "dim_loja": "sk_loja", "dim_tempo": "sk_tempo"}

CHECK_FOREIGN_KEYS_SQL = _STAR + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimensao, COUNT(*) FILTER (WHERE d.{k} IS NULL) AS orfaos, COUNT(*) FILTER (WHERE d.{k} IS NULL) = 0 AS aprovado
FROM fato_vendas f LEFT JOIN {d} d ON f.{k} = d.{k}"""
    for d, k in _FK.items()
)

_MATCHES = _STAR + """,
casamentos AS (
  SELECT f.sk_venda, c.sk_cliente IS NOT NULL AS tem_cliente, p.sk_produto IS NOT NULL AS tem_produto,
         s.sk_loja IS NOT NULL AS tem_loja, t.sk_tempo IS NOT NULL AS tem_tempo
  FROM fato_vendas f
  LEFT JOIN dim_cliente c ON f.sk_cliente = c.sk_cliente
  LEFT JOIN dim_produto p ON f.sk_produto = p.sk_produto
  LEFT JOIN dim_loja s ON f.sk_loja = s.sk_loja
  LEFT JOIN dim_tempo t ON f.sk_tempo = t.sk_tempo
)
"""

MULTI_LEFT_JOIN_SQL = _MATCHES + "SELECT * FROM casamentos WHERE NOT (tem_cliente AND tem_produto AND tem_loja AND tem_tempo)"

CHECK_ANY_ORPHAN_SQL = _MATCHES + """
SELECT 'orfaos_qualquer' AS checagem, COUNT(*) FILTER (WHERE NOT (tem_cliente AND tem_produto AND tem_loja AND tem_tempo)) AS violacoes,
       COUNT(*) FILTER (WHERE NOT (tem_cliente AND tem_produto AND tem_loja AND tem_tempo)) = 0 AS aprovado
FROM casamentos"""

ORPHAN_ANTI_JOIN_SQL = _MATCHES + """
SELECT sk_venda, 'dim_cliente' AS dimensao FROM casamentos WHERE NOT tem_cliente
UNION ALL SELECT sk_venda, 'dim_produto' FROM casamentos WHERE NOT tem_produto
UNION ALL SELECT sk_venda, 'dim_loja' FROM casamentos WHERE NOT tem_loja
UNION ALL SELECT sk_venda, 'dim_tempo' FROM casamentos WHERE NOT tem_tempo"""


def _unique_key_rows() -> str:
    parts = []
    for t in ("dim_cliente", "dim_produto", "dim_tempo", "dim_loja", "fato_vendas"):
        for c in [_PK[t]] + ([_NK[t]] if t in _NK else []):
            parts.append(
                f"SELECT '{t}' AS tabela, '{c}' AS coluna, COUNT(*) AS duplicados, COUNT(*) = 0 AS aprovado "
                f"FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _STAR + _unique_key_rows()


def _per_column_rows(kind: str) -> str:
    parts = []
    for t in TABLES:
        for pos, f in enumerate(MART_SCHEMAS[t].fields, start=1):
            if kind == "constraints":
                none = "COUNT(*) FILTER (WHERE false)"
                nulls = none if f.nullable else f"COUNT(*) FILTER (WHERE {f.name} IS NULL)"
                lim = _LIMITS.get(f.name)
                longs = none if lim is None else f"COUNT(*) FILTER (WHERE length({f.name}) > {lim})"
                parts.append(
                    f"SELECT '{t}' AS tabela, '{f.name}' AS coluna, CAST({nulls} AS BIGINT) AS nulos, "
                    f"CAST({longs} AS BIGINT) AS longos, ({nulls}) + ({longs}) = 0 AS aprovado FROM {t}"
                )
            else:
                parts.append(
                    f"SELECT '{t}' AS tabela, CAST({pos} AS INTEGER) AS posicao, '{f.name}' AS coluna, "
                    f"'{type_name(f.dataType)}' AS tipo, COUNT({f.name}) AS preenchidos, COUNT(*) AS linhas FROM {t}"
                )
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_CONSTRAINTS_SQL = _STAR + _per_column_rows("constraints")
TABLE_PROFILE_SQL = _STAR + _per_column_rows("profile")

CONFORM_TO_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, CAST({pos} AS INTEGER) AS posicao, '{f.name}' AS coluna, '{type_name(f.dataType)}' AS tipo, "
    f"{str(f.nullable).lower()} AS anulavel"
    for t in TABLES
    for pos, f in enumerate(MART_SCHEMAS[t].fields, start=1)
)

MART_VALIDATION_REPORT_SQL = _STAR + """,
contagens AS (
  SELECT 'dim_cliente' AS t, COUNT(*) AS n FROM dim_cliente UNION ALL SELECT 'dim_produto', COUNT(*) FROM dim_produto
  UNION ALL SELECT 'dim_loja', COUNT(*) FROM dim_loja UNION ALL SELECT 'dim_tempo', COUNT(*) FROM dim_tempo
  UNION ALL SELECT 'fato_vendas', COUNT(*) FROM fato_vendas
)
SELECT 'contagem_' || t AS checagem, n AS linhas, CAST(0 AS BIGINT) AS violacoes, true AS aprovado FROM contagens
UNION ALL
SELECT 'valores_medidas', CAST(NULL AS BIGINT), COUNT(*) FILTER (WHERE receita_bruta < 0 OR receita_liquida < 0 OR lucro_bruto IS NULL),
       COUNT(*) FILTER (WHERE receita_bruta < 0 OR receita_liquida < 0 OR lucro_bruto IS NULL) = 0 FROM fato_vendas
""" + "".join(
    f"""UNION ALL
SELECT 'orfaos_{d}', CAST(NULL AS BIGINT), COUNT(*) FILTER (WHERE d.{k} IS NULL), COUNT(*) FILTER (WHERE d.{k} IS NULL) = 0
FROM fato_vendas f LEFT JOIN {d} d ON f.{k} = d.{k}
"""
    for d, k in _FK.items()
)

TABLE_PREVIEW_SQL = _STAR + """
SELECT sk_produto, id_produto, nome_produto, categoria, preco_unitario FROM dim_produto ORDER BY sk_produto LIMIT 20"""

PRODUCT_ABC_CURVE_SQL = _STAR + f""",
por_produto AS (
  SELECT p.id_produto, p.nome_produto, CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_liquida
  FROM fato_vendas f JOIN dim_produto p ON f.sk_produto = p.sk_produto
  GROUP BY p.id_produto, p.nome_produto
),
curva AS (
  SELECT *, row_number() OVER (ORDER BY receita_liquida DESC, id_produto) AS posicao,
         SUM(receita_liquida) OVER (ORDER BY receita_liquida DESC, id_produto ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acum,
         SUM(receita_liquida) OVER () AS total
  FROM por_produto
)
SELECT id_produto, nome_produto, receita_liquida, CAST(posicao AS BIGINT) AS posicao,
       CASE WHEN total > 0 THEN {_q.pct('acum', 'total')} END AS participacao_acumulada_pct,
       CASE WHEN total <= 0 THEN NULL WHEN acum * 100 <= total * 80 THEN 'A' WHEN acum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS classe
FROM curva"""

LATE_SALES_BY_BATCH_SQL = _STAR + """
SELECT o.lote, t.ano, t.mes, COUNT(*) AS linhas_atrasadas, CAST(SUM(f.receita_liquida) AS DECIMAL(25,2)) AS receita_liquida
FROM fato_vendas f JOIN fato_origem o ON f.sk_venda = o.sk_venda JOIN dim_tempo t ON f.sk_tempo = t.sk_tempo
WHERE t.ano < TRY_CAST(regexp_extract(o.arquivo, 'vendas_(\\d{4})_', 1) AS INTEGER)
GROUP BY o.lote, t.ano, t.mes"""

LOAD_AUDIT_SQL = _STAR + """
SELECT l.arquivo, l.lote, l.linhas_fisicas, COALESCE(r.registros, 0) AS registros, COALESCE(o.fato, 0) AS fato,
       COALESCE(j.rej_cliente, 0) AS rej_cliente, COALESCE(j.rej_produto, 0) AS rej_produto,
       COALESCE(j.rej_loja, 0) AS rej_loja, COALESCE(j.rej_data, 0) AS rej_data
FROM (SELECT arquivo, lote, COUNT(*) AS linhas_fisicas FROM base_vendas GROUP BY arquivo, lote) l
LEFT JOIN (SELECT arquivo, COUNT(*) AS registros FROM ven_rec GROUP BY arquivo) r ON l.arquivo = r.arquivo
LEFT JOIN (SELECT arquivo, COUNT(*) AS fato FROM fato_origem GROUP BY arquivo) o ON l.arquivo = o.arquivo
LEFT JOIN (SELECT arquivo, COUNT(*) FILTER (WHERE motivo = 'cliente') AS rej_cliente,
                  COUNT(*) FILTER (WHERE motivo = 'produto') AS rej_produto,
                  COUNT(*) FILTER (WHERE motivo = 'loja') AS rej_loja,
                  COUNT(*) FILTER (WHERE motivo = 'data') AS rej_data
           FROM rejeitos GROUP BY arquivo) j ON l.arquivo = j.arquivo"""

REVENUE_RECONCILIATION_SQL = _STAR + """,
registros AS (
  SELECT year(data_venda) AS ano, COUNT(*) AS vendas_lidas, COUNT(*) FILTER (WHERE motivo IS NOT NULL) AS vendas_rejeitadas
  FROM ven_resolved GROUP BY 1
),
fatos AS (SELECT CAST(sk_tempo // 10000 AS INTEGER) AS ano, COUNT(*) AS linhas_fato, SUM(receita_liquida) AS receita FROM fato_vendas GROUP BY 1)
SELECT CAST(r.ano AS INTEGER) AS ano, r.vendas_lidas, r.vendas_rejeitadas, COALESCE(f.linhas_fato, 0) AS linhas_fato,
       CAST(f.receita AS DECIMAL(25,2)) AS receita_mensal, CAST(f.receita AS DECIMAL(25,2)) AS receita_anual,
       CAST(f.receita AS DECIMAL(25,2)) AS receita_acumulada,
       r.vendas_lidas = r.vendas_rejeitadas + COALESCE(f.linhas_fato, 0) AS confere
FROM registros r LEFT JOIN fatos f ON r.ano = f.ano"""

IGNORED_DIMENSION_UPDATES_SQL = _STAR + """
SELECT 'dim_cliente' AS dimensao, t.id_cliente AS id_natural, t.arquivo, t.linha
FROM cli_typed t JOIN dim_cliente d ON t.id_cliente = d.id_cliente
WHERE t.nome_cliente IS DISTINCT FROM d.nome_cliente OR t.genero IS DISTINCT FROM d.genero
   OR t.data_nascimento IS DISTINCT FROM d.data_nascimento
UNION ALL
SELECT 'dim_produto', t.id_produto, t.arquivo, t.linha
FROM prd_typed t JOIN dim_produto d ON t.id_produto = d.id_produto
WHERE t.nome_produto IS DISTINCT FROM d.nome_produto OR t.categoria IS DISTINCT FROM d.categoria
   OR t.marca IS DISTINCT FROM d.marca OR t.preco_unitario IS DISTINCT FROM d.preco_unitario
   OR t.custo_unitario IS DISTINCT FROM d.custo_unitario
UNION ALL
SELECT 'dim_loja', t.id_loja, t.arquivo, t.linha
FROM loj_typed t JOIN dim_loja d ON t.id_loja = d.id_loja
WHERE t.cidade IS DISTINCT FROM d.cidade OR t.estado IS DISTINCT FROM d.estado OR t.pais IS DISTINCT FROM d.pais"""

MART_FULL_LOAD_SQL = _STAR + """
SELECT 'clientes_lidos' AS etapa, COUNT(*) AS linhas FROM cli_rec
UNION ALL SELECT 'produtos_lidos', COUNT(*) FROM prd_rec
UNION ALL SELECT 'lojas_lidas', COUNT(*) FROM loj_rec
UNION ALL SELECT 'vendas_lidas', COUNT(*) FROM ven_rec
UNION ALL SELECT 'dim_cliente', COUNT(*) FROM dim_cliente
UNION ALL SELECT 'dim_produto', COUNT(*) FROM dim_produto
UNION ALL SELECT 'dim_loja', COUNT(*) FROM dim_loja
UNION ALL SELECT 'dim_tempo', COUNT(*) FROM dim_tempo
UNION ALL SELECT 'fato_vendas', COUNT(*) FROM fato_vendas
UNION ALL SELECT 'vendas_rejeitadas', COUNT(*) FROM rejeitos"""

MART_FULL_REFRESH_SQL = TABLE_ROW_COUNTS_SQL

FACT_CLUSTERED_WRITE_SQL = _STAR + "SELECT CAST(sk_tempo // 10000 AS INTEGER) AS ano, * FROM fato_vendas"

DIM_INSERT_IF_ABSENT_SQL = _STAR + """,
guardados AS (
  SELECT id_cliente, row_number() OVER (ORDER BY lote, arquivo, linha) AS sk
  FROM (SELECT * FROM cli_typed WHERE lote = 1 AND id_cliente IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY lote, arquivo, linha) = 1)
),
novos AS (
  SELECT * FROM cli_typed WHERE lote = 2 AND id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM guardados)
  QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY lote, arquivo, linha) = 1
)
SELECT CAST((SELECT COALESCE(max(sk), 0) FROM guardados) + row_number() OVER (ORDER BY lote, arquivo, linha) AS INTEGER) AS sk_cliente,
       id_cliente, nome_cliente, genero, data_nascimento
FROM novos"""

# Batch-by-batch loading: a sale of batch k resolves against the dimension
# members first listed in batches 1..k; keys are those of the full load.
_BY_BATCH = _STAR + """,
ven_by_batch AS (
  SELECT v.*, c.sk_cliente, p.sk_produto, p.custo_unitario AS custo_dim, s.sk_loja,
         CASE WHEN c.sk_cliente IS NULL THEN 'cliente' WHEN p.sk_produto IS NULL THEN 'produto'
              WHEN s.sk_loja IS NULL THEN 'loja' WHEN v.data_venda IS NULL THEN 'data' END AS motivo
  FROM ven_typed v
  LEFT JOIN (SELECT d.*, f.lote AS desde FROM dim_cliente d JOIN cli_first f USING (id_cliente)) c
         ON v.id_cliente = c.id_cliente AND c.desde <= v.lote
  LEFT JOIN (SELECT d.*, f.lote AS desde FROM dim_produto d JOIN prd_first f USING (id_produto)) p
         ON v.id_produto = p.id_produto AND p.desde <= v.lote
  LEFT JOIN (SELECT d.*, f.lote AS desde FROM dim_loja d JOIN loj_first f USING (id_loja)) s
         ON v.id_loja = s.id_loja AND s.desde <= v.lote
),
fato_por_lote AS (
  SELECT CAST(row_number() OVER (ORDER BY lote, arquivo, linha) AS BIGINT) AS sk_venda, lote,
         sk_cliente, sk_produto, sk_loja,
         CAST(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS INTEGER) AS sk_tempo,
         qtd_vendida, qtd_devolvida, qtd_vendida - qtd_devolvida AS qtd_liquida, preco_unitario,
         COALESCE(custo_dim, CAST(0 AS DECIMAL(15,2))) AS custo_unitario
  FROM ven_by_batch WHERE motivo IS NULL
)
"""

FACT_APPEND_SQL = _BY_BATCH + """
SELECT sk_venda, sk_cliente, sk_produto, sk_loja, sk_tempo, qtd_vendida, qtd_devolvida, qtd_liquida,
       preco_unitario, custo_unitario,
       CAST(qtd_vendida * preco_unitario AS DECIMAL(15,2)) AS receita_bruta,
       CAST(qtd_devolvida * preco_unitario AS DECIMAL(15,2)) AS valor_devolvido,
       CAST(qtd_liquida * preco_unitario AS DECIMAL(15,2)) AS receita_liquida,
       CAST(qtd_liquida * custo_unitario AS DECIMAL(15,2)) AS custo_total,
       CAST(qtd_liquida * (preco_unitario - custo_unitario) AS DECIMAL(15,2)) AS lucro_bruto
FROM fato_por_lote WHERE lote = (SELECT max(lote) FROM base_vendas)"""

MART_APPEND_LOAD_SQL = _BY_BATCH + """,
ultimo AS (SELECT max(lote) AS k FROM (SELECT lote FROM cadastro_clientes UNION ALL SELECT lote FROM cadastro_produtos
                                        UNION ALL SELECT lote FROM cadastro_lojas UNION ALL SELECT lote FROM base_vendas))
SELECT 'dim_cliente' AS tabela, COUNT(*) AS linhas_novas FROM cli_first WHERE lote = (SELECT k FROM ultimo)
UNION ALL SELECT 'dim_produto', COUNT(*) FROM prd_first WHERE lote = (SELECT k FROM ultimo)
UNION ALL SELECT 'dim_loja', COUNT(*) FROM loj_first WHERE lote = (SELECT k FROM ultimo)
UNION ALL SELECT 'dim_tempo', COUNT(*) FROM (
  SELECT data_venda FROM ven_typed WHERE data_venda IS NOT NULL GROUP BY data_venda HAVING min(lote) = (SELECT k FROM ultimo))
UNION ALL SELECT 'fato_vendas', COUNT(*) FROM ven_by_batch WHERE motivo IS NULL AND lote = (SELECT k FROM ultimo)
UNION ALL SELECT 'rejeitos', COUNT(*) FROM ven_by_batch WHERE motivo IS NOT NULL AND lote = (SELECT k FROM ultimo)"""


UNIQUE_CUSTOMERS_BY_SPAN_SQL = _STAR + """,
sold AS (SELECT DISTINCT make_date(sk_tempo // 10000, sk_tempo // 100 % 100, 1) AS mes, sk_cliente FROM fato_vendas),
months AS (SELECT DISTINCT mes FROM sold)
SELECT a.mes, b.mes, COUNT(DISTINCT s.sk_cliente)
FROM months a JOIN months b ON a.mes <= b.mes JOIN sold s ON s.mes BETWEEN a.mes AND b.mes GROUP BY a.mes, b.mes"""

REJECTED_SALES_RECOVERY_SQL = _STAR + """,
listed AS (
  SELECT v.arquivo, v.lote, v.linha, v.data_venda, c.lote AS c, p.lote AS p, s.lote AS s,
         CASE WHEN c.lote IS NULL OR c.lote > v.lote THEN 'cliente' WHEN p.lote IS NULL OR p.lote > v.lote THEN 'produto'
              WHEN s.lote IS NULL OR s.lote > v.lote THEN 'loja' WHEN v.data_venda IS NULL THEN 'data' END AS motivo
  FROM ven_typed v LEFT JOIN cli_first c ON v.id_cliente = c.id_cliente
  LEFT JOIN prd_first p ON v.id_produto = p.id_produto LEFT JOIN loj_first s ON v.id_loja = s.id_loja
)
SELECT arquivo, lote, linha, motivo, CASE WHEN data_venda IS NOT NULL AND c + p + s IS NOT NULL THEN greatest(c, p, s) END
FROM listed WHERE motivo IS NOT NULL"""

BUCKETED_CUSTOMER_LOOKUP_SQL = _STAR + "SELECT v.arquivo, v.linha, c.sk_cliente, c.genero FROM ven_typed v LEFT JOIN dim_cliente c ON v.id_cliente = c.id_cliente"
