"""Stage jobs that read inputs, transform them and write the results."""
