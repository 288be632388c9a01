"""Column names and types of the five order exports.

Each export is an already-joined table, so rows repeat per payment, item,
review or location point and ``order_id`` is never unique.  Types are those
the jobs work with; CSV exports are cast to them by column name.
"""

from __future__ import annotations

ORDERS_MERGED = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_approved_at": "timestamp_ntz",
    "order_delivered_carrier_date": "timestamp_ntz",
    "order_delivered_customer_date": "timestamp_ntz",
    "order_estimated_delivery_date": "timestamp_ntz",
    "payment_sequential": "bigint",
    "payment_type": "string",
    "payment_installments": "bigint",
    "payment_value": "double",
}

SALES_REVIEWS = {
    "order_id": "string",
    "order_item_id": "bigint",
    "product_id": "string",
    "seller_id": "string",
    "shipping_limit_date": "timestamp_ntz",
    "price": "double",
    "freight_value": "double",
    "review_id": "string",
    "review_score": "double",
    "review_comment_title": "string",
    "review_comment_message": "string",
    "review_creation_date": "timestamp_ntz",
    "review_answer_timestamp": "timestamp_ntz",
}

PRODUCT_REVIEWS = {
    "order_id": "string",
    "product_id": "string",
    "product_category_name": "string",
    "product_photos_qty": "bigint",
    "product_weight_g": "bigint",
    "review_id": "string",
    "review_score": "double",
}

MERGED_DATA = {
    "order_id": "string",
    "order_item_id": "bigint",
    "customer_id": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "bigint",
    "customer_city": "string",
    "customer_state": "string",
    "order_status": "string",
    # kept as raw text: the jobs parse it themselves, strictly or leniently
    "order_purchase_timestamp": "string",
    "product_id": "string",
    "product_category_name": "string",
    "seller_id": "string",
    "price": "double",
    "freight_value": "double",
    "payment_type": "string",
    "payment_value": "double",
    "review_score": "double",
}

GEO_ORDERS = {
    "row_seq": "bigint",
    "order_id": "string",
    "customer_zip_code_prefix": "bigint",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_delivered_customer_date": "timestamp_ntz",
    "geolocation_zip_code_prefix": "bigint",
    "geolocation_city": "string",
    "geolocation_state": "string",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
}

TABLES = {
    "orders_merged": ORDERS_MERGED,
    "sales_reviews": SALES_REVIEWS,
    "product_reviews": PRODUCT_REVIEWS,
    "merged_data": MERGED_DATA,
    "geo_orders": GEO_ORDERS,
}

# Columns each dashboard question cannot run without.
RFM_REQUIRED = ("order_purchase_timestamp", "customer_unique_id", "order_id", "price")
