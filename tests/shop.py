"""Synthetic retail dataset with five sales, small enough to verify by hand."""

from decimal import Decimal

RAW_FILES = {
    "products": """ProductID,ProductName,Category,Subcategory,CostPrice,SalePrice
1,Tea,Drinks,Hot,7.00,8.00
2,Sample,Drinks,Cold,1.00,0.00
3,"Mug, large",Home,Kitchen,9.00,8.00
4,Lamp,Home,Light,10.00,20.00
""",
    "stores": """STOREID,REGION,CITY,STORENAME
1,North,Alton,S1
2,North,ALTN,S2
3,South," brook ",S3
4,South,Cray,S4
""",
    "cities_lookup": """RawCity,StandardCity
Alton,Alton
ALTN,Alton
Brook,Brook
""",
    "calendar": """DateID,Date,Year,Quarter,Month,Day,Weekday
20230101,2023-01-01,2023,1,1,1,Sunday
20230102,2023-1-2,2023,1,1,2,Monday
20231230,2023-12-30,2023,4,12,30,Saturday
20240102,2024-01-02,2024,1,1,2,Tuesday
20240230,2024-02-30,2024,1,2,30,Friday
""",
    "sales": """SalesID,DateID,ProductID,StoreID,QtySold,Revenue
1,20230101,1,1,1,8.00
2,20230102,1,2,2,16.00
3,20231230,2,3,3,0.00
4,20240102,3,4,2,16.00
5,20231230,3,3,50,400.00
""",
}


def write_raw_files(folder, **extra_lines):
    """Write the five raw CSV files to a new directory, appending any extra lines given per dataset."""
    folder.mkdir(parents=True)
    for dataset, text in RAW_FILES.items():
        (folder / f"{dataset}.csv").write_text(
            text + "".join(f"{line}\n" for line in extra_lines.get(dataset, []))
        )
    return folder


def money(amount):
    return Decimal(str(amount))
