"""bomwise: material planning for spare-parts supply on Spark.

The library turns stored masters (products, bills of materials, substitutes,
plant sites), stock snapshots, customer orders and purchase orders into the
daily planning answers: which components are short at which plant, what could
replace them, how many units of each product can be built, and how the stored
tables change when the day's upload files arrive.

Every operator is a function from DataFrames to DataFrames built from Spark's
own column functions, so Catalyst plans, prunes and pushes down the whole run.
"""

__all__ = ["session"]
