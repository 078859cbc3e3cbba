"""Load plans: the ETL jobs that move data between warehouse layers."""
