"""Column expressions for DNA, text, paths and hits. All of them run in the JVM."""
