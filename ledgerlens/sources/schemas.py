"""Declared schemas of the raw tables.

Jobs read with these schemas instead of inferring them, so a file with a
drifted type fails at the scan rather than deep inside a report.  Shop
timestamps are UTC instants (``TimestampType``); rental timestamps carry no
zone (``TimestampNTZType``).  Money is a two-place decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_USERS = _schema(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _I),
    ("gender", _S), ("city", _S), ("postal_code", _S), ("country", _S),
    ("traffic_source", _S), ("created_at", _TS),
)

SHOP_PRODUCTS = _schema(
    ("id", _L), ("cost", T.DecimalType(12, 2)), ("category", _S), ("name", _S), ("brand", _S),
    ("retail_price", T.DecimalType(12, 2)), ("department", _S), ("sku", _S),
    ("distribution_center_id", _I),
)

SHOP_ORDERS = _schema(
    ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S), ("created_at", _TS),
    ("returned_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS), ("num_of_item", _I),
)

SHOP_ORDER_ITEMS = _schema(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
    ("inventory_item_id", _L), ("status", _S), ("created_at", _TS), ("shipped_at", _TS),
    ("delivered_at", _TS), ("returned_at", _TS), ("sale_price", T.DecimalType(12, 2)),
)

SHOP_WEB_EVENTS = _schema(
    ("id", _L), ("user_id", _L), ("sequence_number", _I), ("session_id", _S),
    ("created_at", _TS), ("ip_address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("browser", _S), ("traffic_source", _S), ("uri", _S),
    ("event_type", _S),
)

FILM = _schema(
    ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
    ("language_id", _L), ("original_language_id", _L), ("rental_duration", _I),
    ("rental_rate", T.DecimalType(4, 2)), ("length", _I),
    ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
    ("special_features", T.ArrayType(_S, True)), ("category_id", _L),
    ("category_name", _S), ("last_update", _NTZ),
)

RENTER = _schema(
    ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S),
    ("email", _S), ("active", _B), ("create_date", _NTZ), ("last_update", _NTZ),
)

INVENTORY = _schema(
    ("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _NTZ),
)

RENTAL = _schema(
    ("rental_id", _L), ("rental_date", _NTZ), ("inventory_id", _L), ("customer_id", _L),
    ("return_date", _NTZ), ("staff_id", _L), ("last_update", _NTZ),
)

PAYMENT = _schema(
    ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
    ("amount", T.DecimalType(5, 2)), ("payment_date", _NTZ), ("last_update", _NTZ),
)

GAME_SALES = _schema(
    ("rank", _L), ("name", _S), ("platform", _S), ("year", _S), ("genre", _S),
    ("publisher", _S), ("na_sales", _D), ("eu_sales", _D), ("jp_sales", _D),
    ("other_sales", _D), ("global_sales", _D),
)

CALL_LOG = _schema(
    ("id", _S), ("customer_name", _S), ("sentiment", _S), ("csat_score", _I),
    ("call_timestamp", _S), ("reason", _S), ("city", _S), ("state", _S), ("channel", _S),
    ("response_time", _S), ("call_duration_minutes", _I), ("call_center", _S),
)

ACTOR = _schema(("actor_id", _L), ("first_name", _S), ("last_name", _S))

FILM_ACTOR = _schema(("actor_id", _L), ("film_id", _L))

CONTACT = _schema(
    ("contact_id", _L), ("staff_id", _L), ("customer_id", _L), ("first_name", _S), ("last_name", _S),
    ("store_id", _L), ("address", _S), ("postal_code", _S), ("phone", _S), ("city", _S), ("country", _S),
)

CHANGE_LOG = _schema(
    ("change_id", _L), ("changed_at", _TS), ("subject", _S), ("operation", _S), ("order_id", _L), ("status", _S),
    ("film_id", _L), ("new_film_id", _L), ("title", _S), ("description", _S), ("category_id", _L), ("category_name", _S),
)

TABLES: dict[str, T.StructType] = {
    "shop_users": SHOP_USERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "shop_web_events": SHOP_WEB_EVENTS,
    "film": FILM,
    "renter": RENTER,
    "inventory": INVENTORY,
    "rental": RENTAL,
    "payment": PAYMENT,
    "game_sales": GAME_SALES,
    "call_log": CALL_LOG,
    "actor": ACTOR,
    "film_actor": FILM_ACTOR,
    "contact": CONTACT,
    "change_log": CHANGE_LOG,
}
