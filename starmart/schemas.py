"""Table layouts of the three warehouse layers.

Bronze tables keep the source extracts' column order, which is also the
order of the fields in the delivered CSV files. Silver tables carry the cleaned
values plus the ``dwh_create_date`` load stamp. Gold tables are the star.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Longest text value the warehouse stores in any text column.
MAX_TEXT_LENGTH = 50

BRONZE = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.StringType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quntity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

BRONZE_TABLES = tuple(BRONZE)

# Folder name of each source file in a delivery, and the bronze table it feeds.
SOURCE_FOLDERS = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_AZ12": "erp_cust_az12",
    "loc_A101": "erp_loc_a101",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}

SILVER_DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                     "cst_marital_status string, cst_gndr string, cst_create_date date, "
                     "dwh_create_date timestamp_ntz",
    "crm_prd_info": "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
                    "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt date, "
                         "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, "
                         "sls_price int, dwh_create_date timestamp_ntz",
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz",
}

GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
                     "last_name string, country string, marital_status string, gender string, "
                     "birthdate date, create_date date",
    "dim_products": "product_key bigint, product_id bigint, product_number string, product_name string, "
                    "category_id string, category string, sub_category string, maintenance string, "
                    "product_cost int, product_line string, start_date date",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, order_date date, "
                  "order_ship_date date, order_due_date date, sales_amount int, quantity int, price int",
}

GOLD_TABLES = tuple(GOLD_DDL)

