"""Reports on refunds, chargebacks and related metrics."""
