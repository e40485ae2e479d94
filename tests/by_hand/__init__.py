"""Job tests on small synthetic inputs with manually calculated expected results."""
