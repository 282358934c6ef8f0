"""Credit-approval data quality, modelling and reporting on Apache Spark."""
