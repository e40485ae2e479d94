WITH @export_layers
@mom_report
