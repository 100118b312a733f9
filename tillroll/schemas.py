"""Column names and schemas for events and items. All columns are nullable."""

EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "price",
    "user_id",
    "user_session",
)

# Deduplication key: rows that match on all of these columns describe the same action. The most
# selective column comes first so that most sort comparisons are resolved by the key prefix.
EVENT_KEY = ("user_session", "user_id", "product_id", "price", "event_type")

ITEM_ATTRIBUTES = ("category_id", "category_code", "brand")
ITEM_COLUMNS = ("product_id", *ITEM_ATTRIBUTES)

EVENT_SCHEMA = (
    "event_time timestamp, event_type string, product_id bigint, price decimal(10,2), "
    "user_id bigint, user_session string"
)
ARRIVAL_SCHEMA = f"{EVENT_SCHEMA}, received_at timestamp"

ITEM_SCHEMA = (
    "product_id bigint, category_id bigint, category_code string, brand string"
)
ITEM_UPDATE_SCHEMA = f"{ITEM_SCHEMA}, updated_at timestamp"

# Event types logged by the shop. Unrecognized values are preserved but not counted as any of these.
VIEW = "view"
CART = "cart"
REMOVAL = "remove_from_cart"
PURCHASE = "purchase"
