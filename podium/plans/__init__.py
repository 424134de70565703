"""Job plans: the medallion, publishing, and runnable jobs over a folder of tables."""
