"""Text corpus preprocessing for language-model training.

Each operator reads only the specified columns and defines its own output columns, so other input
columns cannot cause name collisions. Intermediate tables, models and default outputs are written
to `spark.checkpoint.dir`, so they survive executor loss.
"""
