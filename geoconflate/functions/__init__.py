"""Column expressions that run entirely in the JVM. Arguments are column names or SQL fragments."""
