"""Column expressions shared across jobs. All except the UDFs run entirely in the JVM."""
