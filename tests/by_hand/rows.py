"""Builders for raw test rows that accept short column aliases."""

from tests.support.tables import sale, update

COLUMN_ALIASES = {
    "code": "product_code",
    "name": "product_name",
    "agent": "sales_agent_name",
    "campaign": "campaign_name",
    "order": "order_date_kyiv",
    "start": "subscription_start_date",
    "end": "subscription_deactivation_date",
    "back": "return_date_kyiv",
    "last_rebill": "last_rebill_date_kyiv",
    "price": "original_amount",
    "discount": "discount_amount",
    "total": "total_amount",
    "rebilled": "total_rebill_amount",
    "rebills": "number_of_rebills",
    "returned": "returned_amount",
    "refund": "has_refund",
    "chargeback": "has_chargeback",
}


def row(reference_id, **cells) -> dict:
    raw_values = {
        COLUMN_ALIASES.get(name, name): str(value) for name, value in cells.items()
    }
    return sale(None if reference_id is None else str(reference_id), **raw_values)


def update_row(
    delivery_id: int, line_no: int, sent_at: str, reference_id, **cells
) -> dict:
    return update(delivery_id, line_no, sent_at, **row(reference_id, **cells))
