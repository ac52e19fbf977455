"""Column-level functions: text cleaning, number and date parsing, the
fingerprint hash and the seeded measures. All return Spark Columns."""
