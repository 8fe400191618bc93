"""Statistical business register on Spark.

For each period the register links incoming legal units to enterprises,
derives employment from payroll returns and turnover from VAT returns,
assigns regions from postcodes, creates new enterprises with repeatable
identifiers, and publishes enterprises, hierarchy links and change sets
as Parquet tables. Every step is a DataFrame operator built from Spark's
own functions.
"""
