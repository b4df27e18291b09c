"""Lending record factories with defaults and IDs starting at 1, so tests specify only overrides."""

from tests.support import table

FIRST, SECOND = "2024-03-01", "2024-03-02"


def applications(spark, *rows):
    defaults = dict(
        customer_id=1, product="A", biz_date=FIRST, status="APPROVED", amount=100
    )
    records = [{"application_id": n, **row} for n, row in enumerate(rows, start=1)]
    return table(spark, "credit_application", records, row_version=2, **defaults)


def drawdowns(spark, *rows):
    defaults = dict(
        application_id=1, product="A", draw_date=FIRST, status="SUCCESS", amount=10
    )
    records = [{"drawdown_id": n, **row} for n, row in enumerate(rows, start=1)]
    return table(spark, "drawdown", records, row_version=2, **defaults)


def make_raw_applications(spark, *rows):
    defaults = dict(
        customer_id=1, product="a", biz_date="20240301", status="approved", amount="100"
    )
    records = [
        {"load_id": n, "application_id": n, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return table(
        spark,
        "raw_application",
        records,
        row_version=1,
        extracted_at=SECOND,
        **defaults
    )


def make_raw_drawdowns(spark, *rows):
    defaults = dict(
        application_id=1,
        product="a",
        draw_date="20240301",
        status="success",
        amount="10",
    )
    records = [
        {"load_id": n, "drawdown_id": n, **row} for n, row in enumerate(rows, start=1)
    ]
    return table(
        spark, "raw_drawdown", records, row_version=1, extracted_at=SECOND, **defaults
    )
