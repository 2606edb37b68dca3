SELECT order_product_id, profit_margin, margin_percent AS profit_margin_percent,
       (lines.sales > 0 AND abs(margin_percent) > 999.99) IS TRUE AS margin_overflows
FROM lines JOIN line_ratios USING (order_product_id)
