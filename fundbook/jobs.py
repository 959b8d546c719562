"""The catalogue of runnable jobs: name to function of (spark, tables folder).

Jobs that act on request tables (ledger deletes and corrections) are not
listed here because they also need the requests; call them from
``fundbook.plans.changes`` with a request DataFrame.
"""

from __future__ import annotations

from fundbook.plans import carts, changes, cleanup, exports, orders, sellers, shifts, stock
from fundbook.streaming import jobs as streams

JOBS = {
    # online sales per seller
    "seller_payout_report": sellers.seller_payout_report,
    "seller_product_profit_report": sellers.seller_product_profit_report,
    "seller_leaderboard": sellers.seller_leaderboard,
    "sales_totals": sellers.sales_totals,
    "approx_distinct_buyers_per_seller": sellers.approx_distinct_buyers_per_seller,
    "approx_order_value_quantiles": sellers.approx_order_value_quantiles,
    "seller_keys": sellers.seller_keys,
    "seller_owed_all_channels": sellers.seller_owed_all_channels,
    # orders
    "order_admin_listing": orders.order_admin_listing,
    "recompute_order_totals": orders.recompute_order_totals,
    "seller_sales_detail": orders.seller_sales_detail,
    "customer_order_lookup": orders.customer_order_lookup,
    "order_labels": orders.order_labels,
    "unmatched_order_lines": orders.unmatched_order_lines,
    "split_order_lineage": orders.split_order_lineage,
    "key_violations": orders.key_violations,
    "localize_order_dates": orders.localize_order_dates,
    "products_bought_together": orders.products_bought_together,
    "escape_text_columns": orders.escape_text_columns,
    "payment_links": orders.payment_links,
    # stock
    "unit_costs": sellers.unit_costs,
    "sale_prices": sellers.sale_prices,
    "inventory_report": stock.inventory_report,
    "online_units_by_stock_item": stock.online_units_by_stock_item,
    "purchase_history": stock.purchase_history,
    "catalog_listing": stock.catalog_listing,
    "format_amounts": stock.format_amounts,
    "calendar_labels": stock.calendar_labels,
    "restore_statements": stock.restore_statements,
    "low_stock_items": stock.low_stock_items,
    "sale_batch_costs": stock.sale_batch_costs,
    "order_fulfilment_plan": stock.order_fulfilment_plan,
    # booth shifts
    "shift_report": shifts.shift_report,
    "seller_shift_earnings": shifts.seller_shift_earnings,
    "shift_product_totals": shifts.shift_product_totals,
    "slot_reconciliation": shifts.slot_reconciliation,
    "slot_grand_totals": shifts.slot_grand_totals,
    "shift_ledger_report": shifts.shift_ledger_report,
    "roster_listing": shifts.roster_listing,
    "shift_entry_pricing": shifts.shift_entry_pricing,
    "booth_slot_mix": shifts.booth_slot_mix,
    "shift_history": shifts.shift_history,
    # carts
    "cart_state": carts.cart_state,
    "cart_totals": carts.cart_totals,
    "priced_cart_lines": carts.priced_cart_lines,
    "cart_update_replies": carts.cart_update_replies,
    "abandoned_carts": carts.abandoned_carts,
    "latest_checkout_per_cart": carts.latest_checkout_per_cart,
    "normalize_entries": carts.normalize_entries,
    "validate_checkouts": carts.validate_checkouts,
    # ledger changes
    "place_orders_from_carts": changes.place_orders_from_carts,
    "settle_order_payments": changes.settle_order_payments,
    "order_status_updates": changes.order_status_updates,
    "order_delete_cascade": changes.order_delete_cascade,
    "slot_takings_upsert": changes.slot_takings_upsert,
    "validate_ledger_rows": changes.validate_ledger_rows,
    "order_flow_end_to_end": changes.order_flow_end_to_end,
    # exports
    "order_info_export": exports.order_info_export,
    "product_totals_export": exports.product_totals_export,
    "seller_lines_export": exports.seller_lines_export,
    # streams (run until the available input is drained)
    "cart_state_stream": streams.cart_state_stream,
    "live_cart_demand_stream": streams.live_cart_demand_stream,
    "live_slot_totals_stream": streams.live_slot_totals_stream,
    "live_seller_sales_stream": streams.live_seller_sales_stream,
    "order_status_stream": streams.order_status_stream,
    "seller_channel_mix": sellers.seller_channel_mix,
    "daily_cash_flow": sellers.daily_cash_flow,
    "stock_timeline": stock.stock_timeline,
    "unpaid_balances": orders.unpaid_balances,
    "ledger_entry_lookup": changes.ledger_entry_lookup,
    # repairs
    "renamed_product_repair": cleanup.renamed_product_repair,
    "seller_name_cleanup": cleanup.seller_name_cleanup,
    "restore_deleted_entries": cleanup.restore_deleted_entries,
}
