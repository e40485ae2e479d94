-- The sales before and after the updates, each built from scratch.
before AS MATERIALIZED (WITH @export_layers FROM sales),
after AS MATERIALIZED (WITH @merged_layers FROM sales)
