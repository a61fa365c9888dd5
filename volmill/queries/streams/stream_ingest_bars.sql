-- The stream lands the bars of every trading day.
SELECT * FROM {typed_bars}
