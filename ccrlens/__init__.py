"""ccrlens: daily counterparty credit risk reporting on Spark.

From exposure and transaction snapshots the library selects the OTC derivative
and credit default swap books, totals their risk measures per day, counterparty
and asset class, spreads diversified CVA capital over the groups, measures the
change since the previous business day and publishes extracts, pivots, trend
series and data-quality reports. Every job is a lazy DataFrame plan of built-in
Spark operators; nothing passes whole through the driver.
"""
