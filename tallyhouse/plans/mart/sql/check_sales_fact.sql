WITH @export_layers
@fact_checks
