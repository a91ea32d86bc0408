"""Carbon accounting for cab fleets on Apache Spark.

Loads and cleans monthly trip files, computes CO2 from emission factors, and builds reports.
"""
