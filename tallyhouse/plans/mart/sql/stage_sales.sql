WITH @export_layers
FROM staged
