"""DataFrame operators that Spark lacks, and skew-resistant alternatives to built-in ones."""
