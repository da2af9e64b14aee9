"""Column names, column groups and schemas for the marketplace data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TAGS = "sous_categorie_1"
PHRASE = "sous_categorie_2"
DESCRIPTION = "description_produit"
PRODUCT = "nom_produit"
SHOP = "nom_magasin"

# Listing columns grouped by feature type. Exports and features follow this order.
TEXT_COLUMNS = (TAGS, PHRASE, DESCRIPTION)
CATEGORY_COLUMNS = (
    "url_image",
    "taille",
    "matiere",
    "age",
    "garantie",
    "couleur",
    "wifi",
    "etat",
    "vintage",
    "marque",
    "auteur",
    "editions",
    "categorie",
    "sous_categorie_3",
    "sous_categorie_4",
    "nom_produit",
    "nom_magasin",
)
NUMBER_COLUMNS = (
    "annee",
    "hauteur_produit",
    "largeur_image",
    "largeur_produit",
    "longueur_image",
    "longueur_produit",
    "nb_images",
    "poids",
    "pointure",
    "prix",
)
LISTING_COLUMNS = TEXT_COLUMNS + CATEGORY_COLUMNS + NUMBER_COLUMNS
BOOLEAN_COLUMNS = ("wifi", "vintage")
DIMENSION_COLUMNS = ("hauteur_produit", "largeur_produit", "longueur_produit")

# IDs are only unique within the train or test split, so listings need a composite key.
LISTING_KEYS = ("split", "id")

# Ordering columns for a listing's events. The event that sorts last is the latest.
EVENT_VERSION = ("changed_at", "event_id")

# Target label (time to sale): 0 = fast, 1 = medium, 2 = slow.
TIME_TO_SALE = "delai_vente"
N_CLASSES = 3

# Sentinel that replaces missing numeric values in model input.
MISSING_NUMBER = -999.0


def _get_listing_column_type(name: str) -> DataType:
    if name in NUMBER_COLUMNS:
        return DoubleType()
    return BooleanType() if name in BOOLEAN_COLUMNS else StringType()


LISTING_FIELDS = StructType(
    [StructField(name, _get_listing_column_type(name)) for name in LISTING_COLUMNS]
)
LABEL_FIELDS = StructType([StructField(TIME_TO_SALE, LongType())])

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        *LISTING_FIELDS,
    ]
)
RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("dataset", StringType()),
        StructField("file_name", StringType()),
        StructField("record_no", IntegerType()),
        StructField("raw_text", StringType()),
    ]
)
