"""Cities united from made-up spellings."""

from __future__ import annotations

from tests.conftest import frame, rows_of
from vitrine.operators.gazetteer import city_gazetteer, fold_name

ROWS = """geolocation_state,geolocation_city,order_id,order_purchase_timestamp,order_delivered_customer_date,geolocation_lat,geolocation_lng
SP,São  Paulo,a,2023-01-01 00:00:00,2023-01-01 10:00:00,,-46.0
SP,sao paulo ,a,2023-01-01 00:00:00,2023-01-01 20:00:00,-23.5,-47.0
SP,sao paulo ,b,2023-01-02 00:00:00,,-20.0,
SP,SAO PAULO,c,2022-12-31 00:00:00,,,
RJ,sao paulo ,d,2023-01-01 00:00:00,,1.0,2.0
SP,NA,e,2023-01-01 00:00:00,,1.0,2.0
SP, ,f,2023-01-01 00:00:00,,1.0,2.0
"""
DDL = ("geolocation_state string, geolocation_city string, order_id string, order_purchase_timestamp timestamp_ntz, "
       "order_delivered_customer_date timestamp_ntz, geolocation_lat double, geolocation_lng double")


def test_case_accents_and_padding_never_make_a_second_city(spark):
    rows = frame(spark, ROWS, DDL)
    wanted = [("RJ", "sao paulo", "sao paulo ", 1, 1, None, 1.0, 2.0), ("SP", "sao paulo", "sao paulo ", 3, 3, 15.0, -23.5, -47.0)]
    assert rows_of(city_gazetteer(rows)) == wanted
    assert rows_of(city_gazetteer(rows.orderBy("order_id", ascending=False))) == wanted


def test_folded_names():
    assert [fold_name(name) for name in ("  ÁGUA\tBoa ", "Ünye", "서울", "́")] == ["agua boa", "unye", "서울", ""]
