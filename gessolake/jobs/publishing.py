"""Publish the denormalised offer catalogue, the price list and a database for downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import number_rows
from gessolake.plans.holdings import enrich_works
from gessolake.session import shuffle_partitions
from gessolake.sources.catalogue import CLEANED_TABLES, Catalogue, Dataset
from gessolake.sources.database import BucketSpec, Database
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, KEYS, OFFER_COLUMNS, OFFER_KEY
from gessolake.sources.sinks import Versions, save_table

WORK_DETAIL_COLUMNS = [
    "painting_name",
    "style",
    "artist_name",
    "museum_name",
    "country",
]


def publish_offer_catalogue(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Publish clean offers for catalogued works, with painting, artist, museum and canvas details.

    Missing details stay null. Each run adds a version that supersedes the previous one; read it
    with ``Versions(spark, target).read_latest()``. Artists and museums are joined to the works
    before the one-to-many join to offers.
    """
    catalogue = Catalogue.open(spark, dataset)
    store = Versions(spark, catalogue.output_folder(target, "offer-catalogue"))

    def load_dimension(table: str, **aliases: str) -> DataFrame:
        aliased_cols = [col(column).alias(name) for name, column in aliases.items()]
        return catalogue.one_per_key(table).select(*KEYS[table], *aliased_cols)

    works = catalogue.clean("artwork").select(
        "work_id", col("name").alias("painting_name"), "style", "artist_id", "museum_id"
    )
    artists = load_dimension("artist", artist_name="full_name")
    museums = load_dimension("museum", museum_name="name", country="country")
    works = lookup_join(
        works, artists, "artist_id", "left", profile=catalogue.raw("artwork")
    )
    works = lookup_join(
        works, museums, "museum_id", "left", profile=catalogue.raw("artwork")
    )

    raw_offers = catalogue.raw("product_size")
    sizes = load_dimension("canvas_size", canvas_label="label")
    offers = catalogue.clean("product_size").select(*OFFER_COLUMNS)
    offers = lookup_join(
        offers,
        works.select("work_id", *WORK_DETAIL_COLUMNS),
        "work_id",
        profile=raw_offers,
    )
    return store.add(lookup_join(offers, sizes, "size_id", "left", profile=raw_offers))


def sorted_price_list(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Publish all clean offers, numbered by descending sale price with nulls last.

    Rows are returned in that order, and the saved files preserve it when read in file name order.
    """
    catalogue = Catalogue.open(spark, dataset)
    output_dir = catalogue.output_folder(target, "price-list")
    offers = catalogue.clean("product_size").select(*OFFER_COLUMNS)
    numbered = number_rows(
        offers, [], [desc("sale_price"), *OFFER_KEY], "list_position"
    )
    price_list = numbered.select("list_position", *OFFER_COLUMNS)
    save_table(price_list, output_dir)
    return price_list


def publish_database(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    database: str = "art_catalogue",
    buckets: int | None = None,
) -> DataFrame:
    """Publish the clean tables to a database in the session catalog and return its works.

    Works, offers, tags and images are bucketed by work id, so joins between them avoid a shuffle.
    Each run writes new files under ``target`` before pointing the tables at them. Any query or
    update job can then take ``Database(spark, database)`` as its dataset.
    """
    catalogue = Catalogue.open(spark, dataset).check()
    bucket_spec = BucketSpec(buckets or shuffle_partitions(spark), ["work_id"])
    table_buckets = {
        table: bucket_spec for table in CATALOGUE_SCHEMAS if "work_id" in KEYS[table]
    }
    target_db = Database(spark, database, buckets=table_buckets)
    target_db.create(catalogue.output_folder(target, "database"))
    cleaned = {table: catalogue.clean(table) for table in CATALOGUE_SCHEMAS}
    published = Catalogue.from_frames(
        spark,
        catalogue.save_change(target_db, cleaned, clean=CLEANED_TABLES),
        is_clean=True,
    )
    artwork_cols = CATALOGUE_SCHEMAS["artwork"].names
    works = enrich_works(published.raw("artwork").select(*artwork_cols), published)
    return works.select(*artwork_cols, "n_offers", "n_subjects", "url")
