"""Load and index wiki dumps and detect text reuse with Apache Spark."""
