"""Column expressions shared by all jobs. They use Spark's built-in functions only."""
