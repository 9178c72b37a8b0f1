"""Product data model: columns, natural key and tiebreak rules for conflicting scrapes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """An entity type with tracked history. The history operators accept any entity.

    `key` is the natural key column, `updated_at` is the observation timestamp column, and
    `attributes` are the columns stored with each version. Among rows with the same key and
    timestamp, the one with the lowest `prefer` values is kept. `surrogate_key` names the column
    that identifies a version in a dimension.
    """

    key: str
    attributes: tuple[str, ...] = ()
    updated_at: str = "updated_at"
    prefer: tuple[str, ...] = ()
    surrogate_key: str = "version_sk"

    @property
    def tiebreak(self) -> tuple[str, ...]:
        """Columns that totally order conflicting rows, so arrival order never affects results."""
        return (*self.prefer, *self.attributes)

    @property
    def version_columns(self) -> tuple[str, ...]:
        """The key, the attributes and the validity interval [valid_from, valid_to)."""
        return (self.key, *self.attributes, "valid_from", "valid_to")


# Columns of a scraped product page, in feed order.
ATTRIBUTES = (
    "url",
    "title",
    "images",
    "description",
    "product_id",
    "sku",
    "gtin13",
    "brand",
    "price",
    "currency",
    "availability",
    "uniq_id",
)
FEED_TEXT_COLUMNS = (*ATTRIBUTES, "scraped_at")

# Candidate columns for the product's natural key, most reliable first.
IDENTIFIERS = ("product_id", "sku", "uniq_id")

# Customer-facing columns, used to detect changes between deliveries.
OFFER_COLUMNS = ("title", "price", "currency", "availability")

DEFAULT_CURRENCY = "USD"

PRODUCT = Entity(
    "product_nk", ATTRIBUTES, prefer=("row_idx",), surrogate_key="dim_product_sk"
)
