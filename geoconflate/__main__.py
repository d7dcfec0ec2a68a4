from geoconflate.cli import main

main()
