WITH @merged_layers
FROM fact
