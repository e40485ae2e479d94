WITH @merged_layers
@mom_report
